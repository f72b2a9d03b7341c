SELECT * REPLACE (array_to_string([coalesce(s, '?') FOR s IN services], '|') AS services),
       CASE WHEN CASE WHEN patient_id NOT IN ('', 'P-WALKIN')
                      THEN max(make_date(year, month, day)) OVER (PARTITION BY patient_id)
                      ELSE make_date(year, month, day) END < DATE '2023-12-01'
            THEN 'archive' ELSE 'live' END AS stored_in
FROM encounters
