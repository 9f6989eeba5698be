SELECT desynpuf_id, diagnosis_code,
    count(*) FILTER (feed = 'inpatient') AS inpatient_claims,
    count(*) FILTER (feed = 'outpatient') AS outpatient_claims,
    count(*) FILTER (feed = 'carrier') AS carrier_claims,
    count(*) FILTER (diagnosis_code = icd9_dgns_cd_1) > 0 AS ever_principal,
    min(service_date) AS first_seen, max(service_date) AS last_seen
FROM (SELECT *, unnest(list_distinct(diagnoses)) AS diagnosis_code FROM claims)
WHERE desynpuf_id IS NOT NULL AND diagnosis_code <> ''
GROUP BY ALL
