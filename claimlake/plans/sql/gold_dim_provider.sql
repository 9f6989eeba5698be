SELECT prvdr_num, md5(prvdr_num) AS provider_key,
    count(*) AS claim_count,
    count(*) FILTER (feed = 'inpatient') AS inpatient_count,
    min(service_date) AS first_claim_date,
    max(service_date) AS last_claim_date
FROM claims
WHERE prvdr_num <> ''
GROUP BY ALL
