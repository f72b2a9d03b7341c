-- uses: aged_encounters
SELECT id, medical_record_id, birth_date, born::VARCHAR AS born, age, age_band,
       coalesce(age, CASE WHEN iso_years < 200 THEN iso_years END)::INT AS age_with_iso
FROM (SELECT *, 2024 - year(as_iso) - (strftime(as_iso, '%m-%d') > '06-15')::INT AS iso_years FROM aged_encounters)
