SELECT lag(npi) OVER (PARTITION BY desynpuf_id ORDER BY service_date, npi) AS source, npi AS target
FROM (SELECT DISTINCT desynpuf_id, service_date, prf_physn_npi AS npi FROM claims)
WHERE desynpuf_id IS NOT NULL AND service_date IS NOT NULL AND npi <> ''
