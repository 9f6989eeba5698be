SELECT *
FROM (
    SELECT desynpuf_id, clm_id, service_date AS clm_from_dt,
        unnest(procedures) AS procedure_code,
        generate_subscripts(procedures, 1)::INT AS procedure_sequence
    FROM claims
    WHERE feed = 'inpatient'
)
WHERE procedure_code <> ''
