SELECT scope AS feed, period, count(*) AS row_count, count(DISTINCT desynpuf_id) AS patients
FROM services,
    unnest([feed, 'all']) scopes(scope),
    unnest([strftime(service_date, '%Y-%m'), strftime(service_date, '%Y'), 'all']) periods(period)
WHERE desynpuf_id IS NOT NULL AND service_date IS NOT NULL
GROUP BY ALL
