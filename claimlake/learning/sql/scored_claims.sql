SELECT desynpuf_id, clm_id, service_date AS clm_from_dt, payment > 10000 AS is_high_cost
FROM claims
WHERE feed = 'inpatient' AND claim_year >= 2010
