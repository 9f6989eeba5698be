WITH days AS (
    SELECT desynpuf_id, service_date, count(*) AS service_count, coalesce(sum(amount), 0) AS total
    FROM services
    WHERE desynpuf_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY ALL
)
SELECT desynpuf_id, service_date, service_count, total::DOUBLE AS day_cost,
    (sum(total) OVER care)::DOUBLE AS running_cost,
    (sum(total) OVER (care RANGE INTERVAL 364 DAYS PRECEDING))::DOUBLE AS cost_365_days,
    (service_date - lag(service_date) OVER care)::INT AS days_since_previous
FROM days
WINDOW care AS (PARTITION BY desynpuf_id ORDER BY service_date)
