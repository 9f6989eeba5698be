WITH stays AS (
    SELECT DISTINCT desynpuf_id, service_date AS admission_date, end_date AS discharge_date
    FROM claims
    WHERE feed = 'inpatient' AND desynpuf_id IS NOT NULL AND service_date <= end_date
)
SELECT *, EXISTS (
    SELECT 1 FROM stays later
    WHERE later.desynpuf_id = s.desynpuf_id
        AND later.admission_date - s.discharge_date BETWEEN 1 AND 30
) AS readmitted
FROM stays s
WHERE year(discharge_date) >= 2010
