WITH cells AS (
    SELECT desynpuf_id, patient_version, bronze_load_date, column_name, text
    FROM versions UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^(bene|sp)_')))
)
SELECT desynpuf_id, newer.patient_version, column_name,
    older.text AS old_value, newer.text AS new_value, newer.bronze_load_date AS changed_on
FROM cells newer JOIN cells older USING (desynpuf_id, column_name)
WHERE newer.patient_version = older.patient_version + 1 AND newer.text IS DISTINCT FROM older.text
