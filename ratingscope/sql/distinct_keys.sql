SELECT DISTINCT business_id FROM business WHERE contains(full_address, 'Stanford')
