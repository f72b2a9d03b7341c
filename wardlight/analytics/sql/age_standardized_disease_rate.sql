-- uses: aged_encounters
WITH used AS (
    SELECT hospital_name, diagnosis, age_band FROM aged_encounters WHERE age IS NOT NULL AND hospital_name IS NOT NULL
), rates AS (
    SELECT diagnosis, age_band, count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS rate
    FROM used
    GROUP BY diagnosis, age_band
)
SELECT hospital_name, diagnosis, observed, sum(patients * rate) AS expected, observed / expected AS ratio
FROM (SELECT hospital_name, diagnosis, count(*) AS observed FROM used WHERE diagnosis <> '' GROUP BY ALL)
JOIN (SELECT hospital_name, age_band, count(*) AS patients FROM used GROUP BY ALL) USING (hospital_name)
JOIN rates USING (diagnosis, age_band)
GROUP BY hospital_name, diagnosis, observed
