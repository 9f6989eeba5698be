SELECT feed AS table_name, bronze_load_timestamp,
    count(DISTINCT bronze_source_file) AS file_count,
    count(*) AS row_count,
    count(DISTINCT desynpuf_id) AS patient_count,
    min(service_date) AS first_service_date,
    max(service_date) AS last_service_date,
    count(*) FILTER (bronze_load_date - service_date > 90) AS late_rows,
    count(record_id) FILTER (first_run < bronze_load_timestamp) AS known_id_rows
FROM (
    SELECT *, min(bronze_load_timestamp) OVER (PARTITION BY feed, record_id) AS first_run
    FROM services
)
GROUP BY ALL
