SELECT claim_year, claim_type, count(*) AS claim_count, sum(amount)::DOUBLE AS total_payment,
    (row_number() OVER (ORDER BY claim_year NULLS LAST, claim_type))::INT AS position
FROM claims
GROUP BY claim_year, claim_type
