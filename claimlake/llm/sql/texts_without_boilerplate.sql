WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source,
            unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents
    )
), hosts AS (
    SELECT source, count(*) AS host_pages FROM documents GROUP BY source
), judged AS (
    SELECT lines.*,
        count(DISTINCT doc_id) OVER (PARTITION BY lines.source, bare) AS line_pages,
        bare <> '' AND line_pages >= 3 AND line_pages / host_pages > 0.01 AS unwanted
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
)
SELECT doc_id, documents.source,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT unwanted), '')
    END AS text,
    count(line)::INT AS n_lines,
    (count(line) FILTER (unwanted))::INT AS n_lines_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source
