-- uses: aged_encounters
SELECT id, medical_record_id, age, diagnosis FROM aged_encounters WHERE age IS NOT NULL AND diagnosis <> ''
