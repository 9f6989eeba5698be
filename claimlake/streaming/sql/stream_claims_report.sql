SELECT claim_year, claim_type, count(*) AS claim_count,
    count(*) FILTER (payment > 10000) AS high_cost_count,
    sum(amount)::DOUBLE AS total_payment, max(bronze_load_timestamp) AS last_loaded
FROM claims
GROUP BY ALL
