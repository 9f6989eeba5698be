SELECT DISTINCT * EXCLUDE (bronze_load_timestamp, bronze_load_date, bronze_source_file)
FROM prescription
