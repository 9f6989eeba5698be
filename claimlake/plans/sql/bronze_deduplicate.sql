WITH sent AS (
    SELECT 'beneficiary' AS table_name, bronze_load_timestamp, bronze_source_file,
        list_value(*COLUMNS(* EXCLUDE (bronze_load_timestamp, bronze_load_date))) AS content
    FROM beneficiary
    UNION ALL
    SELECT feed, bronze_load_timestamp, bronze_source_file,
        list_value(*COLUMNS('_id$|^segment$|_dt$|_num$|_amt|_cd_|_npi$'))
    FROM services
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, content ORDER BY bronze_load_timestamp, bronze_source_file
    ) AS copy
    FROM sent
)
SELECT table_name, bronze_source_file, count(*) AS rows_in,
    count(*) FILTER (copy = 1) AS rows_kept, count(*) FILTER (copy > 1) AS rows_dropped
FROM numbered
GROUP BY ALL
