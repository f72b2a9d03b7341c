-- uses: disease_rate_by_faculty
SELECT * FROM disease_rate_by_faculty ORDER BY faculty, diagnosis NULLS LAST
