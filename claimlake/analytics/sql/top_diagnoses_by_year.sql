WITH categories AS (
    SELECT claim_type, claim_year, icd9_dgns_cd_1[:3] AS category, count(*) AS claim_count,
        count(DISTINCT desynpuf_id) AS patient_count, coalesce(sum(amount), 0) AS total
    FROM claims
    WHERE feed <> 'carrier' AND service_date IS NOT NULL AND icd9_dgns_cd_1 <> ''
    GROUP BY ALL
)
SELECT claim_type, claim_year,
    (row_number() OVER (setting ORDER BY total DESC, category))::INT AS position,
    category, claim_count, patient_count, total::DOUBLE AS total_payment,
    total::DOUBLE / nullif(sum(total) OVER setting, 0)::DOUBLE AS payment_share
FROM categories
WINDOW setting AS (PARTITION BY claim_type, claim_year)
QUALIFY position <= 10
