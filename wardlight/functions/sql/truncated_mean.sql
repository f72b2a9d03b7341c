-- uses: aged_encounters
SELECT hospital_name, trunc(sum(age) / count(age))::BIGINT AS average_age FROM aged_encounters GROUP BY ALL
