WITH admitted AS (
    SELECT sp_state_code, gender, age_band, (
        SELECT count(DISTINCT service_date) FROM claims c
        WHERE feed = 'inpatient' AND c.desynpuf_id = p.desynpuf_id
    ) AS admissions
    FROM patients p
)
SELECT sp_state_code, count(*) AS patient_count,
    sum(admissions)::BIGINT AS observed_admissions,
    sum(expected) AS expected_admissions,
    observed_admissions / nullif(expected_admissions, 0) AS admission_ratio
FROM (SELECT *, avg(admissions) OVER (PARTITION BY gender, age_band) AS expected FROM admitted)
GROUP BY sp_state_code
