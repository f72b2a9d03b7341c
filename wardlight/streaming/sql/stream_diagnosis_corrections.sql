-- uses: landed_encounters
WITH deliveries AS (
    SELECT DISTINCT id, medical_record_id, make_timestamp(epoch_us(delivery.arrived_at)) AS arrived_at, diagnosis
    FROM landed_encounters
)
SELECT id, medical_record_id, a.arrived_at AS first_arrived, b.arrived_at AS second_arrived,
       a.diagnosis AS old_diagnosis, b.diagnosis AS new_diagnosis
FROM deliveries a JOIN deliveries b USING (id, medical_record_id)
WHERE epoch_us(b.arrived_at) - epoch_us(a.arrived_at) BETWEEN 1 AND 72 * 3600000000
  AND a.diagnosis IS DISTINCT FROM b.diagnosis
