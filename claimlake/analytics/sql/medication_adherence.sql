WITH used AS (
    SELECT desynpuf_id, prod_srvc_id, service_date,
        service_date + unnest(range(days_supply))::INT AS day
    FROM fills
    WHERE desynpuf_id IS NOT NULL AND prod_srvc_id <> '' AND service_date IS NOT NULL
        AND days_supply BETWEEN 1 AND 365
), covered AS (
    SELECT desynpuf_id, prod_srvc_id, day, bool_or(day = service_date) AS is_fill_day,
        day - lag(day) OVER (PARTITION BY desynpuf_id, prod_srvc_id ORDER BY day) - 1 AS gap
    FROM used
    GROUP BY desynpuf_id, prod_srvc_id, day
)
SELECT desynpuf_id, prod_srvc_id, count(*) FILTER (is_fill_day) AS fill_days,
    min(day) AS first_day, max(day) AS last_day, count(*) AS covered_days,
    count(*) / (max(day) - min(day) + 1) AS proportion_covered,
    max(gap)::INT AS longest_gap,
    5 * count(*) >= 4 * (max(day) - min(day) + 1) AS is_adherent
FROM covered
GROUP BY desynpuf_id, prod_srvc_id
HAVING fill_days >= 2
