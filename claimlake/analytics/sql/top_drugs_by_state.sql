WITH placed AS (
    SELECT v.sp_state_code, prescription_year, prod_srvc_id, f.desynpuf_id, amount
    FROM fills f
    LEFT JOIN versions v ON v.desynpuf_id = f.desynpuf_id
        AND effective_start_date <= service_date
        AND service_date < effective_end_date + is_current::INT
    WHERE service_date IS NOT NULL AND prod_srvc_id <> ''
)
SELECT sp_state_code, prescription_year,
    (row_number() OVER (
        PARTITION BY sp_state_code, prescription_year
        ORDER BY coalesce(sum(amount), 0) DESC, prod_srvc_id
    ))::INT AS position,
    prod_srvc_id, count(*) AS fill_count, count(DISTINCT desynpuf_id) AS patient_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_cost
FROM placed
GROUP BY sp_state_code, prescription_year, prod_srvc_id
QUALIFY position <= 10
