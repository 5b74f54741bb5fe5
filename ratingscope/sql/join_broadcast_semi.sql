SELECT * FROM review WHERE business_id IN (SELECT DISTINCT business_id FROM business WHERE contains(full_address, 'Palo Alto'))
