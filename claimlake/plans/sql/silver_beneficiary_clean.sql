SELECT * EXCLUDE (patient_version, born, died, age_band, conditions)
        REPLACE (born AS bene_birth_dt, died AS bene_death_dt),
    died IS NOT NULL AS is_deceased
FROM versions
