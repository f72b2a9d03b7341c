-- uses: decoded_text_encounters
SELECT id, medical_record_id, len(services)::INT AS service_count, array_to_string(services, '|') AS services
FROM decoded_text_encounters
