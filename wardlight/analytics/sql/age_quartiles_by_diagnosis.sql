-- uses: aged_encounters
SELECT diagnosis, n AS patient_count, ages[1] AS min_age, ages[ceil(n / 4)::INT] AS q1_age,
       ages[ceil(n / 2)::INT] AS median_age, ages[ceil(3 * n / 4)::INT] AS q3_age, ages[n] AS max_age
FROM (
    SELECT diagnosis, count(*) AS n, list(age ORDER BY age) AS ages
    FROM aged_encounters
    WHERE age IS NOT NULL AND diagnosis <> ''
    GROUP BY diagnosis
)
