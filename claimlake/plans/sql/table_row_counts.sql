SELECT 'beneficiary' AS table_name, count(*) AS row_count FROM beneficiary
UNION ALL SELECT 'inpatient', count(*) FROM inpatient
UNION ALL SELECT 'outpatient', count(*) FROM outpatient
UNION ALL SELECT 'carrier', count(*) FROM carrier
UNION ALL SELECT 'prescription', count(*) FROM prescription
UNION ALL SELECT 'beneficiary_clean', count(*) FROM versions
UNION ALL SELECT 'claims_unified', count(*) FROM claims
UNION ALL SELECT 'prescriptions_clean', count(*) FROM fills
UNION ALL
SELECT 'diagnosis_normalized', count(nullif(code, ''))
FROM (SELECT unnest(diagnoses) AS code FROM claims WHERE feed = 'inpatient')
UNION ALL
SELECT 'procedure_normalized', count(nullif(code, ''))
FROM (SELECT unnest(procedures) AS code FROM claims WHERE feed = 'inpatient')
