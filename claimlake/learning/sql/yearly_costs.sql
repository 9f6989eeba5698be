SELECT desynpuf_id,
    coalesce(sum(amount) FILTER (year(service_date) = 2009), 0)::DOUBLE AS prior_cost,
    coalesce(sum(amount) FILTER (year(service_date) = 2010), 0)::DOUBLE AS actual_cost
FROM patients LEFT JOIN services USING (desynpuf_id)
GROUP BY desynpuf_id
