WITH stays AS (
    SELECT DISTINCT desynpuf_id, service_date AS admitted, end_date AS discharged
    FROM claims
    WHERE feed = 'inpatient'
), visits AS (
    SELECT *, row_number() OVER () AS visit FROM claims WHERE feed = 'outpatient'
)
SELECT desynpuf_id, clm_id, prvdr_num, service_date AS visit_date, payment AS payment_amount,
    count(*) AS stay_count, min(admitted) AS earliest_admission, max(discharged) AS latest_discharge
FROM visits JOIN stays USING (desynpuf_id)
WHERE admitted < service_date AND service_date < discharged
GROUP BY visit, desynpuf_id, clm_id, prvdr_num, service_date, payment
