SELECT feed, record_id, desynpuf_id, service_date, died AS death_date,
    (service_date - died)::INT AS days_after_death, coalesce(payment, 0) AS amount
FROM services JOIN patients USING (desynpuf_id)
WHERE service_date > died
