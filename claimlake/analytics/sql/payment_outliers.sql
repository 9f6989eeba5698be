WITH paid AS (
    SELECT *, icd9_dgns_cd_1 AS diagnosis_code
    FROM claims
    WHERE payment > 0 AND icd9_dgns_cd_1 <> ''
), peers AS (
    SELECT claim_type, diagnosis_code, count(*) AS peer_count,
        list(amount ORDER BY amount)[ceil(count(*) / 4)::INT] AS low,
        list(amount ORDER BY amount)[ceil(count(*) * 3 / 4)::INT] AS high
    FROM paid
    GROUP BY claim_type, diagnosis_code
)
SELECT claim_type, clm_id, desynpuf_id, prvdr_num, diagnosis_code, payment AS payment_amount,
    peer_count, low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile
FROM paid JOIN peers USING (claim_type, diagnosis_code)
WHERE peer_count >= 10 AND amount > high + 3 * (high - low)
