-- uses: ranged_requests, birth_date_readings
WITH wanted AS (
    SELECT *, make_timestamp(epoch_us(requested_at))::DATE AS as_of
    FROM ranged_requests
    WHERE report = 'average_age_by_diagnosis'
), births AS (
    SELECT ingest_date, diagnosis,
           CASE WHEN as_number BETWEEN -7975 AND 199 THEN as_number END AS stated_age,
           CASE WHEN as_number BETWEEN 200 AND 9999 THEN make_date(as_number, 1, 1)
                ELSE as_day_month_year END AS born
    FROM birth_date_readings
    WHERE diagnosis <> ''
), ages AS (
    SELECT request_id, diagnosis,
           coalesce(stated_age, year(as_of) - year(born)
                    - (month(born) * 100 + day(born) > month(as_of) * 100 + day(as_of))::INT) AS age
    FROM wanted JOIN births ON ingest_date BETWEEN start_date AND end_date
)
SELECT request_id, diagnosis, trunc(sum(age) / count(*))::BIGINT AS average_age FROM ages WHERE age < 200 GROUP BY ALL
