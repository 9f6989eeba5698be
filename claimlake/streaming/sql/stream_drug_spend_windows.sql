SELECT window_start, prod_srvc_id, count(*) AS fill_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_cost
FROM (
    SELECT *, date_trunc('week', service_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM fills
    WHERE bronze_load_date - service_date <= 90
)
GROUP BY ALL
