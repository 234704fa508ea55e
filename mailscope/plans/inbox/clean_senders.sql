-- uses: tolerant_addresses
SELECT * EXCLUDE (header) FROM tolerant_addresses WHERE header = 'from'
