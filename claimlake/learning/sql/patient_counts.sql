SELECT desynpuf_id, chronic_condition_count,
    count(*) FILTER (feed = 'inpatient') AS inpatient_count,
    count(*) FILTER (feed = 'outpatient') AS outpatient_count,
    count(*) FILTER (feed = 'carrier') AS carrier_count,
    count(*) FILTER (feed = 'prescription') AS prescription_count
FROM patients LEFT JOIN services USING (desynpuf_id)
GROUP BY ALL
