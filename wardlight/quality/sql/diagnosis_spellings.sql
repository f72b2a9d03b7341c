WITH spellings AS (
    SELECT diagnosis, trim(regexp_replace(lower(nfc_normalize(diagnosis)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded,
           count(*) AS patient_count
    FROM encounters
    GROUP BY diagnosis
)
SELECT diagnosis, folded,
       first_value(diagnosis) OVER (PARTITION BY folded ORDER BY patient_count DESC, diagnosis) AS preferred,
       patient_count, (sum(patient_count) OVER (PARTITION BY folded))::BIGINT AS folded_count
FROM spellings
WHERE folded <> ''
