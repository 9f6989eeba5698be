SELECT feed, year(service_date) AS service_year, list(payment ORDER BY payment) AS amounts
FROM services
WHERE feed <> 'carrier' AND payment IS NOT NULL
GROUP BY ALL
