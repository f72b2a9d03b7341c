-- uses: ranged_requests, birth_date_readings
WITH wanted AS (
    SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS as_of
    FROM ranged_requests
    WHERE report = 'age_group_counts' AND start_date <= end_date
), births AS (
    SELECT ingest_date,
           CASE WHEN as_number BETWEEN -7975 AND 199 THEN as_number END AS stated_age,
           CASE WHEN as_number BETWEEN 200 AND 9999 THEN make_date(as_number, 1, 1)
                ELSE as_day_month_year END AS born
    FROM birth_date_readings
), ages AS (
    SELECT request_id,
           coalesce(stated_age, year(as_of) - year(born)
                    - (month(born) * 100 + day(born) > month(as_of) * 100 + day(as_of))::INT) AS age
    FROM wanted LEFT JOIN births ON ingest_date BETWEEN start_date AND end_date
)
SELECT request_id,
       count(*) FILTER (age < 18) AS children_count,
       count(*) FILTER (age BETWEEN 18 AND 59) AS adults_count,
       count(*) FILTER (age BETWEEN 60 AND 199) AS elders_count
FROM ages
GROUP BY ALL
