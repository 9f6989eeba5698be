WITH used AS (
    SELECT desynpuf_id, prod_srvc_id, service_date + unnest(range(days_supply))::INT AS day
    FROM fills
    WHERE desynpuf_id IS NOT NULL AND prod_srvc_id <> '' AND service_date IS NOT NULL
        AND days_supply BETWEEN 1 AND 365
)
SELECT desynpuf_id, max(drugs)::INT AS peak_drugs,
    first(day ORDER BY drugs DESC, day) AS peak_date,
    count(*) AS days_on_any, count(*) FILTER (drugs >= 5) AS days_on_five
FROM (SELECT desynpuf_id, day, count(DISTINCT prod_srvc_id) AS drugs FROM used GROUP BY ALL)
GROUP BY desynpuf_id
