SELECT prvdr_num, claim_type, count(*) AS claim_count,
    count(DISTINCT desynpuf_id) AS patient_count, coalesce(sum(amount), 0)::DOUBLE AS total_payment
FROM claims
WHERE prvdr_num <> ''
GROUP BY ALL
