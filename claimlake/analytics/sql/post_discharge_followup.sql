WITH discharges AS (
    SELECT DISTINCT desynpuf_id, end_date AS discharge_date
    FROM claims
    WHERE feed = 'inpatient' AND desynpuf_id IS NOT NULL AND end_date IS NOT NULL
)
SELECT d.desynpuf_id, discharge_date,
    min(service_date) FILTER (feed IN ('outpatient', 'carrier')) AS next_visit_date,
    min(service_date) FILTER (feed = 'prescription') AS next_fill_date,
    coalesce(next_visit_date - discharge_date <= 14, false) AS seen_within_14_days,
    count(*) FILTER (service_date - discharge_date <= 90) AS services_90_days,
    coalesce(sum(amount) FILTER (service_date - discharge_date <= 90), 0)::DOUBLE AS cost_90_days
FROM discharges d
LEFT JOIN services s ON s.desynpuf_id = d.desynpuf_id AND s.service_date > d.discharge_date
GROUP BY d.desynpuf_id, discharge_date
