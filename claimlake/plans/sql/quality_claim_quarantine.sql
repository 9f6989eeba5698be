SELECT claim_type, desynpuf_id, clm_id, bronze_source_file,
    concat_ws(',',
        CASE WHEN desynpuf_id IS NULL OR desynpuf_id = '' THEN 'no_patient_id'
            WHEN desynpuf_id NOT IN (SELECT desynpuf_id FROM patients) THEN 'unknown_patient' END,
        CASE WHEN clm_id IS NULL OR clm_id = '' THEN 'no_claim_id' END,
        CASE WHEN service_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN end_date < service_date THEN 'reversed_dates' END,
        CASE WHEN payment IS NULL THEN 'bad_payment' END
    ) AS reasons
FROM claims
WHERE reasons <> ''
