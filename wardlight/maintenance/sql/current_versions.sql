-- uses: landed_encounters
SELECT *, count(*) OVER (PARTITION BY id, medical_record_id) AS deliveries
FROM landed_encounters
WHERE id IS NOT NULL AND medical_record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, medical_record_id
    ORDER BY delivery.arrived_at DESC, delivery.line_id DESC, delivery.bundle_no DESC
) = 1
