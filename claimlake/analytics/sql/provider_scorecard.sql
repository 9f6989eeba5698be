SELECT prvdr_num, claim_type, claim_year, count(*) AS claim_count,
    count(DISTINCT desynpuf_id) AS patient_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_payment,
    median(payment) AS median_payment,
    avg(end_date - service_date + 1) FILTER (end_date >= service_date) AS avg_duration_days,
    count(*) FILTER (payment > 10000) / count(*) AS high_cost_share,
    rank() OVER (
        PARTITION BY claim_type, claim_year ORDER BY coalesce(sum(amount), 0) DESC
    ) AS payment_rank
FROM claims
WHERE prvdr_num <> ''
GROUP BY prvdr_num, claim_type, claim_year
