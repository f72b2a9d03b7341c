-- uses: dated_encounters
SELECT *,
       CASE WHEN regexp_full_match(birth_date, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(birth_date) AS BIGINT) END AS as_number,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND birth_date NOT LIKE '%-0000'
            THEN try_strptime(birth_date, '%d-%m-%Y')::DATE END AS as_day_month_year,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birth_date NOT LIKE '0000-%'
            THEN try_cast(birth_date AS DATE) END AS as_iso
FROM dated_encounters
