-- uses: birth_date_readings
WITH forms AS (
    SELECT hospital_name, birth_date,
           CASE WHEN regexp_full_match(coalesce(birth_date, ''), ' *') THEN 'missing'
                WHEN as_number BETWEEN -7975 AND 199 THEN 'age'
                WHEN as_number BETWEEN 200 AND 9999 THEN 'year'
                WHEN as_day_month_year IS NOT NULL THEN 'day_month_year'
                WHEN as_iso IS NOT NULL THEN 'iso'
                ELSE 'unreadable' END AS form
    FROM birth_date_readings
)
SELECT hospital_name, form, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hospital_name) AS share, min(birth_date) AS example
FROM forms
GROUP BY hospital_name, form
