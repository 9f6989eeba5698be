SELECT claim_type, clm_id, c.desynpuf_id, service_date AS clm_from_dt, payment AS payment_amount,
    sp_state_code, chronic_condition_count
FROM claims c
LEFT JOIN versions v ON v.desynpuf_id = c.desynpuf_id
    AND effective_start_date <= service_date
    AND service_date < effective_end_date + is_current::INT
WHERE payment > 10000
