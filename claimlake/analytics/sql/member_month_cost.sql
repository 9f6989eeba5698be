WITH months AS (
    SELECT unnest(range(DATE '2008-01-01', DATE '2011-01-01', INTERVAL 1 MONTH))::DATE
        AS month_start
), known AS (
    SELECT desynpuf_id, month_start, sp_state_code, died
    FROM versions JOIN months ON bronze_load_date <= last_day(month_start)
    QUALIFY patient_version = max(patient_version) OVER (PARTITION BY desynpuf_id, month_start)
), spending AS (
    SELECT desynpuf_id, date_trunc('month', service_date)::DATE AS month_start, feed, amount
    FROM services
)
SELECT month_start, sp_state_code, count(DISTINCT desynpuf_id) AS member_count,
    coalesce(sum(amount) FILTER (feed <> 'prescription'), 0)::DOUBLE AS claim_cost,
    coalesce(sum(amount) FILTER (feed = 'prescription'), 0)::DOUBLE AS drug_cost,
    coalesce(sum(amount), 0)::DOUBLE / member_count AS cost_per_member
FROM known LEFT JOIN spending USING (desynpuf_id, month_start)
WHERE died IS NULL OR died >= month_start
GROUP BY month_start, sp_state_code
