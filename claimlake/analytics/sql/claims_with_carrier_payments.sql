SELECT claim_type, claim_year, quarter(service_date)::INT AS claim_quarter,
    count(*) AS claim_count,
    count(*) FILTER (paid IS NULL) AS unpriced_count,
    count(*) FILTER (paid > 10000) AS high_cost_count,
    sum(paid)::DOUBLE AS total_payment
FROM (SELECT *, if(feed = 'carrier', list_sum(line_amounts), amount) AS paid FROM claims)
GROUP BY ALL
