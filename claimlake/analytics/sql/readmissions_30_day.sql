WITH stays AS (
    SELECT DISTINCT desynpuf_id, prvdr_num, service_date, end_date
    FROM claims
    WHERE feed = 'inpatient' AND desynpuf_id IS NOT NULL AND service_date <= end_date
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM stays later
        WHERE later.desynpuf_id = s.desynpuf_id AND later.service_date - s.end_date BETWEEN 1 AND 30
    ) AS readmitted
    FROM stays s
)
SELECT prvdr_num, year(end_date)::INT AS discharge_year, count(*) AS stay_count,
    count(*) FILTER (readmitted) AS readmitted_count,
    readmitted_count / stay_count AS readmission_rate
FROM judged
GROUP BY prvdr_num, discharge_year
