-- uses: decoded_text_encounters
SELECT * REPLACE (array_to_string(services, '|') AS services) FROM decoded_text_encounters
