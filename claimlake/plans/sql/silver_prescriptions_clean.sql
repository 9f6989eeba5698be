SELECT desynpuf_id, pde_id, service_date AS srvc_dt, prod_srvc_id, qty_dspnsd_num, days_suply_num,
    ptnt_pay_amt, tot_rx_cst_amt, bronze_load_timestamp, bronze_load_date, bronze_source_file,
    prescription_year, prescription_month, qty_dispensed, days_supply,
    payment AS total_cost, patient_pay, cost_per_day
FROM fills
