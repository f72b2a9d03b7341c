-- uses: flatten_encounters
SELECT doctor_name, count(*) AS bundle_count FROM flatten_encounters GROUP BY ALL
