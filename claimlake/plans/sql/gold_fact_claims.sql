SELECT claim_type, clm_id, segment, desynpuf_id, md5(desynpuf_id) AS patient_key,
    (
        SELECT nullif(count(*), 0)::INT FROM beneficiary b
        WHERE b.desynpuf_id = c.desynpuf_id AND b.bronze_load_date <= c.service_date
    ) AS patient_version,
    prvdr_num, md5(nullif(prvdr_num, '')) AS provider_key,
    strftime(service_date, '%Y%m%d')::INT AS date_key,
    claim_year, quarter(service_date)::INT AS claim_quarter,
    (end_date - service_date + 1)::INT AS claim_duration_days,
    payment AS payment_amount, coalesce(payment > 10000, false) AS is_high_cost
FROM claims c
