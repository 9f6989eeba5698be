SELECT feed AS table_name, column_name, key_value, count(*) AS occurrences,
    (sum(count(*)) OVER (PARTITION BY feed, column_name))::BIGINT AS value_count
FROM services
UNPIVOT (key_value FOR column_name IN (desynpuf_id, prvdr_num, prf_physn_npi, prod_srvc_id))
GROUP BY feed, column_name, key_value
