SELECT business_id, 'Palo Alto' AS location FROM business
WHERE contains(full_address, 'Palo Alto') ORDER BY business_id
