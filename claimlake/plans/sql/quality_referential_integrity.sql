WITH facts AS (
    SELECT *,
        if(desynpuf_id NOT IN (SELECT desynpuf_id FROM patients), desynpuf_id, NULL) AS orphan
    FROM services
)
SELECT 'fact_claims' AS fact_table, 'dim_patient' AS dimension_table, count(*) AS fact_rows,
    count(*) - count(desynpuf_id) AS null_keys,
    count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_keys
FROM facts WHERE feed <> 'prescription'
UNION ALL
SELECT 'fact_claims', 'dim_provider', count(*), count(*) - count(nullif(prvdr_num, '')), 0, 0
FROM claims
UNION ALL
SELECT 'fact_claims', 'dim_date', count(*), count(*) - count(service_date), 0, 0 FROM claims
UNION ALL
SELECT 'fact_prescriptions', 'dim_patient', count(*), count(*) - count(desynpuf_id),
    count(orphan), count(DISTINCT orphan)
FROM facts WHERE feed = 'prescription'
UNION ALL
SELECT 'fact_prescriptions', 'dim_date', count(*), count(*) - count(service_date), 0, 0 FROM fills
