WITH RECURSIVE holdings AS (
    SELECT DISTINCT patient_id, nullif(subscriber_id, '') AS card FROM encounters WHERE patient_id IS NOT NULL
), reach (patient_id, linked) AS (
    SELECT patient_id, patient_id FROM holdings
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reach r JOIN holdings a ON a.patient_id = r.linked JOIN holdings b ON b.card = a.card
)
SELECT r.patient_id, min(linked) AS person_id, count(DISTINCT linked) AS id_count, count(DISTINCT card) AS card_count
FROM reach r JOIN holdings h ON h.patient_id = r.linked
GROUP BY ALL
