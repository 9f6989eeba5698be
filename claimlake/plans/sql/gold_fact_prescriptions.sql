SELECT pde_id, desynpuf_id, md5(desynpuf_id) AS patient_key,
    (
        SELECT nullif(count(*), 0)::INT FROM beneficiary b
        WHERE b.desynpuf_id = f.desynpuf_id AND b.bronze_load_date <= f.service_date
    ) AS patient_version,
    prod_srvc_id, strftime(service_date, '%Y%m%d')::INT AS date_key,
    prescription_year, prescription_month, qty_dispensed, days_supply,
    payment AS total_cost, patient_pay, cost_per_day
FROM fills f
