SELECT *
FROM (
    SELECT desynpuf_id, clm_id, service_date AS clm_from_dt,
        unnest(diagnoses) AS diagnosis_code,
        generate_subscripts(diagnoses, 1)::INT AS diagnosis_sequence
    FROM claims
    WHERE feed = 'inpatient'
)
WHERE diagnosis_code <> ''
