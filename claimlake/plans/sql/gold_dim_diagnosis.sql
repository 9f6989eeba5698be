SELECT code AS diagnosis_code, md5(code) AS diagnosis_key, code[:3] AS category,
    count(DISTINCT clm_id) AS claim_count
FROM (SELECT clm_id, unnest(diagnoses) AS code FROM claims WHERE feed = 'inpatient')
WHERE code <> ''
GROUP BY code
