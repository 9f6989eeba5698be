WITH running AS (
    SELECT desynpuf_id, year(service_date)::INT AS service_year, bronze_load_timestamp,
        sum(amount) OVER (account ORDER BY bronze_load_timestamp) AS total,
        sum(amount) OVER account AS in_the_end
    FROM services
    WHERE feed <> 'carrier' AND desynpuf_id IS NOT NULL AND service_date IS NOT NULL
        AND amount IS NOT NULL
    WINDOW account AS (PARTITION BY desynpuf_id, year(service_date))
)
SELECT desynpuf_id, service_year, min(bronze_load_timestamp) AS crossed_at,
    first(total ORDER BY bronze_load_timestamp)::DOUBLE AS total_at_crossing,
    max(in_the_end)::DOUBLE AS final_total
FROM running
WHERE total > 10000
GROUP BY ALL
