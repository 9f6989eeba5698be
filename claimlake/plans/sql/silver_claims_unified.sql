SELECT desynpuf_id, clm_id, service_date AS clm_from_dt, end_date AS clm_thru_dt, claim_type,
    (end_date - service_date + 1)::INT AS claim_duration_days,
    claim_year, month(service_date)::INT AS claim_month,
    payment AS payment_amount, bronze_load_timestamp,
    coalesce(payment > 10000, false) AS is_high_cost
FROM claims
