SELECT 'dim_patient' AS table_name, count(desynpuf_id) AS row_count, NULL::DOUBLE AS total_amount
FROM beneficiary
UNION ALL
SELECT 'dim_provider', count(DISTINCT nullif(prvdr_num, '')), NULL FROM claims
UNION ALL
SELECT 'dim_diagnosis', count(DISTINCT nullif(code, '')), NULL
FROM (SELECT unnest(diagnoses) AS code FROM claims WHERE feed = 'inpatient')
UNION ALL
SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0), NULL
FROM (SELECT unnest([service_date, end_date]) AS day FROM services)
UNION ALL
SELECT 'fact_claims', count(*), coalesce(sum(amount), 0)::DOUBLE FROM claims
UNION ALL
SELECT 'fact_prescriptions', count(*), coalesce(sum(amount), 0)::DOUBLE FROM fills
UNION ALL
SELECT 'patient_summary', count(*), coalesce(sum(cost), 0)::DOUBLE FROM patients
