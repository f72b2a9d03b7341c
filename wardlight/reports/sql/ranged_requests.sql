SELECT *,
       CASE WHEN regexp_full_match(startdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND startdate NOT LIKE '0000%'
            THEN try_cast(startdate AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(enddate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND enddate NOT LIKE '0000%'
            THEN try_cast(enddate AS DATE) END AS end_date
FROM report_requests
