WITH snapshots AS (
    SELECT *, list_value(*COLUMNS('^(bene|sp)_')) AS state
    FROM versions
    WHERE desynpuf_id IS NOT NULL
), openers AS (
    SELECT *, count(*) OVER (PARTITION BY desynpuf_id) AS all_snapshots
    FROM snapshots
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY desynpuf_id ORDER BY patient_version)
)
SELECT desynpuf_id, (row_number() OVER runs)::INT AS patient_version, COLUMNS('^(bene|sp)_'),
    coalesce(lead(o.patient_version) OVER runs, all_snapshots + 1) - o.patient_version
        AS snapshot_count,
    effective_start_date,
    lead(effective_start_date, 1, DATE '9999-12-31') OVER runs AS effective_end_date,
    lead(effective_start_date) OVER runs IS NULL AS is_current
FROM openers o
WINDOW runs AS (PARTITION BY desynpuf_id ORDER BY o.patient_version)
