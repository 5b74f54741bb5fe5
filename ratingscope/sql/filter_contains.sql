SELECT * FROM business WHERE contains(full_address, 'Stanford')
