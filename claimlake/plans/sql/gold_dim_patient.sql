SELECT desynpuf_id, patient_version,
    md5(desynpuf_id) AS patient_key,
    md5(desynpuf_id) || '-' || patient_version AS patient_version_key,
    gender, race, born AS bene_birth_dt, died AS bene_death_dt, age, chronic_condition_count,
    sp_state_code, effective_start_date, effective_end_date, is_current
FROM versions
WHERE desynpuf_id IS NOT NULL
