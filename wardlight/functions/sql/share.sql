SELECT hospital_name, count(nullif(subscriber_id, '')) / count(*) AS insured_share FROM encounters GROUP BY ALL
