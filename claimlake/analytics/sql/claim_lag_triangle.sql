WITH cells AS (
    SELECT claim_type, date_trunc('month', service_date)::DATE AS service_month,
        date_diff('month', service_date, bronze_load_date)::INT AS lag_months,
        count(*) AS claim_count, coalesce(sum(amount), 0) AS total
    FROM claims
    WHERE service_date IS NOT NULL
    GROUP BY ALL
)
SELECT claim_type, service_month, lag_months, claim_count, total::DOUBLE AS payment,
    (sum(claim_count) OVER so_far)::BIGINT AS cumulative_count,
    (sum(total) OVER so_far)::DOUBLE AS cumulative_payment,
    cumulative_count / sum(claim_count) OVER (PARTITION BY claim_type, service_month) AS completion
FROM cells
WINDOW so_far AS (PARTITION BY claim_type, service_month ORDER BY lag_months)
