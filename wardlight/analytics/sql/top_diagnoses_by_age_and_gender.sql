-- uses: aged_encounters
SELECT age_band, gender,
       (row_number() OVER (PARTITION BY age_band, gender ORDER BY count(*) DESC, diagnosis))::INT AS place,
       diagnosis, count(*) AS patient_count, count(*) / sum(count(*)) OVER (PARTITION BY age_band, gender) AS share
FROM aged_encounters
WHERE age IS NOT NULL AND gender IS NOT NULL AND diagnosis <> ''
GROUP BY age_band, gender, diagnosis
QUALIFY place <= 10
