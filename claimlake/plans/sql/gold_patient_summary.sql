SELECT desynpuf_id, md5(desynpuf_id) AS patient_key,
    count(*) FILTER (feed <> 'prescription') AS claim_count,
    coalesce(sum(amount) FILTER (feed <> 'prescription'), 0)::DOUBLE AS claim_cost,
    count(*) FILTER (feed = 'prescription') AS prescription_count,
    coalesce(sum(amount) FILTER (feed = 'prescription'), 0)::DOUBLE AS prescription_cost,
    coalesce(sum(amount), 0)::DOUBLE AS total_healthcare_cost
FROM patients LEFT JOIN services USING (desynpuf_id)
GROUP BY desynpuf_id
