WITH stays AS (
    SELECT desynpuf_id, service_date, end_date, prvdr_num, amount
    FROM claims
    WHERE feed = 'inpatient' AND desynpuf_id IS NOT NULL AND service_date <= end_date
), openings AS (
    SELECT DISTINCT desynpuf_id, service_date AS episode_start
    FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays earlier
        WHERE earlier.desynpuf_id = s.desynpuf_id
            AND earlier.service_date < s.service_date AND earlier.end_date + 1 >= s.service_date
    )
)
SELECT s.desynpuf_id, episode_start, max(end_date) AS episode_end,
    (max(end_date) - episode_start + 1)::INT AS episode_days,
    count(*) AS claim_count,
    count(DISTINCT nullif(prvdr_num, '')) AS provider_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_payment
FROM stays s
ASOF JOIN openings o ON s.desynpuf_id = o.desynpuf_id AND s.service_date >= o.episode_start
GROUP BY s.desynpuf_id, episode_start
