WITH cells AS (
    SELECT 'beneficiary' AS table_name, bronze_load_date, column_name, text
    FROM beneficiary UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_dt$')))
    UNION ALL
    SELECT 'inpatient', bronze_load_date, column_name, text
    FROM inpatient UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_dt$|_amt')))
    UNION ALL
    SELECT 'outpatient', bronze_load_date, column_name, text
    FROM outpatient UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_dt$|_amt')))
    UNION ALL
    SELECT 'carrier', bronze_load_date, column_name, text
    FROM carrier UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_dt$|_amt')))
    UNION ALL
    SELECT 'prescription', bronze_load_date, column_name, text
    FROM prescription UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('_dt$|_amt|_num$')))
), judged AS (
    SELECT *,
        CASE WHEN column_name LIKE '%dt' THEN 'date' WHEN column_name LIKE '%num' THEN 'int'
            ELSE 'double' END AS target_type,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(text AS DOUBLE) END AS number,
        coalesce(CASE target_type
            WHEN 'date' THEN regexp_full_match(text, '[0-9]{8}') AND text >= '0001'
                AND try_strptime(text, '%Y%m%d') IS NOT NULL
            WHEN 'double' THEN isfinite(number)
            ELSE try_cast(trunc(number) AS INT) IS NOT NULL END, false) AS is_typed
    FROM cells
)
SELECT table_name, column_name, year(bronze_load_date)::INT AS load_year, target_type,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '') AS empty_count,
    count(*) FILTER (text <> '' AND NOT is_typed) AS lost_count,
    count(*) FILTER (is_typed) AS typed_count,
    min(text) FILTER (text <> '' AND NOT is_typed) AS smallest_lost_value
FROM judged
GROUP BY ALL
