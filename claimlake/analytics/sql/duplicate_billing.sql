SELECT claim_type, desynpuf_id, prvdr_num, service_date AS clm_from_dt, end_date AS clm_thru_dt,
    payment AS payment_amount, count(DISTINCT clm_id) AS claim_ids,
    min(clm_id) AS first_clm_id, max(clm_id) AS last_clm_id,
    payment * (claim_ids - 1) AS excess_payment
FROM claims
WHERE desynpuf_id <> '' AND clm_id <> '' AND prvdr_num <> ''
    AND service_date IS NOT NULL AND end_date IS NOT NULL AND payment > 0
GROUP BY claim_type, desynpuf_id, prvdr_num, service_date, end_date, payment
HAVING claim_ids >= 2
