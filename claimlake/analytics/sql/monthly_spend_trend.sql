WITH monthly AS (
    SELECT feeds.feed, month_start::DATE AS month_start, count(services.feed) AS service_count,
        count(DISTINCT desynpuf_id) AS patient_count, coalesce(sum(amount), 0) AS total
    FROM unnest(['inpatient', 'outpatient', 'carrier', 'prescription']) feeds(feed)
    JOIN range(DATE '2008-01-01', DATE '2011-01-01', INTERVAL 1 MONTH) months(month_start) ON true
    LEFT JOIN services
        ON services.feed = feeds.feed AND date_trunc('month', service_date) = month_start
    GROUP BY ALL
)
SELECT feed, month_start, service_count, patient_count, total::DOUBLE AS spend,
    (sum(total) OVER (months ROWS 11 PRECEDING))::DOUBLE AS spend_12_months,
    total::DOUBLE / nullif(lag(total, 12) OVER months, 0)::DOUBLE AS year_on_year
FROM monthly
WINDOW months AS (PARTITION BY feed ORDER BY month_start)
