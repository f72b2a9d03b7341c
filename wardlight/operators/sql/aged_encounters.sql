-- uses: birth_date_readings
WITH births AS (
    SELECT *, CASE WHEN as_number BETWEEN -7975 AND 199 THEN make_date(2024 - as_number, 6, 15)
                   WHEN as_number BETWEEN 200 AND 9999 THEN make_date(as_number, 1, 1)
                   ELSE as_day_month_year END AS born
    FROM birth_date_readings
), lived AS (
    SELECT *, 2024 - year(born) - (strftime(born, '%m-%d') > '06-15')::INT AS years_lived FROM births
)
SELECT *, CASE WHEN years_lived < 200 THEN years_lived END::INT AS age,
       CASE WHEN years_lived < 18 THEN 'child' WHEN years_lived < 60 THEN 'adult'
            WHEN years_lived < 200 THEN 'elder' END AS age_band
FROM lived
