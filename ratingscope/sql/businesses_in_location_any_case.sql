SELECT business_id, 'Palo Alto' AS location FROM business
WHERE contains(lower(full_address), lower('Palo Alto'))
