-- uses: landed_encounters
SELECT patient_id, count(*) OVER patient AS encounter_count,
       make_timestamp(min(epoch_us(delivery.arrived_at)) OVER patient) AS first_arrived,
       make_timestamp(epoch_us(delivery.arrived_at)) AS last_arrived, faculty, diagnosis
FROM landed_encounters
WHERE patient_id IS NOT NULL
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY delivery.arrived_at DESC, delivery.line_id DESC, delivery.bundle_no DESC
) = 1
