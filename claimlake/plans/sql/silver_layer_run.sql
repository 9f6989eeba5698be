SELECT table_name, partition_path, count(*) AS row_count
FROM (
    SELECT 'beneficiary_clean' AS table_name, 'is_current=' || is_current AS partition_path
    FROM versions
    UNION ALL
    SELECT 'claims_unified',
        'claim_year=' || coalesce(claim_year::TEXT, 'null') || '/claim_type=' || claim_type
    FROM claims
    UNION ALL
    SELECT 'prescriptions_clean',
        'prescription_year=' || coalesce(prescription_year::TEXT, 'null')
        || '/prescription_month=' || coalesce(prescription_month::TEXT, 'null')
    FROM fills
    UNION ALL
    SELECT 'diagnosis_normalized', 'diagnosis_sequence=' || slot
    FROM (
        SELECT unnest(diagnoses) AS code, generate_subscripts(diagnoses, 1) AS slot
        FROM claims
        WHERE feed = 'inpatient'
    )
    WHERE code <> ''
)
GROUP BY ALL
