WITH RECURSIVE stays AS (
    SELECT desynpuf_id, prvdr_num, service_date, end_date
    FROM claims
    WHERE feed = 'inpatient' AND prvdr_num <> ''
), transfers AS (
    SELECT a.desynpuf_id,
        unnest([a.prvdr_num, b.prvdr_num]) AS here, unnest([b.prvdr_num, a.prvdr_num]) AS there
    FROM stays a JOIN stays b ON a.desynpuf_id = b.desynpuf_id
    WHERE a.prvdr_num <> b.prvdr_num AND b.service_date - a.end_date IN (0, 1)
), links AS (
    SELECT here, there FROM transfers GROUP BY ALL HAVING count(DISTINCT desynpuf_id) >= 2
), reach AS (
    SELECT DISTINCT prvdr_num, prvdr_num AS reached FROM stays
    UNION
    SELECT prvdr_num, there FROM reach JOIN links ON reached = here
)
SELECT prvdr_num, min(reached) AS network_id, count(*) AS network_size,
    (SELECT count(*) FROM links WHERE here = prvdr_num) AS partner_count
FROM reach
GROUP BY prvdr_num
