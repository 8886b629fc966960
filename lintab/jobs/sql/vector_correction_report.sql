WITH r AS (
    SELECT DISTINCT ON (record_id) record_id, vector_id, idx, val, loaded_at FROM vector_records
    WHERE idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
e AS (
    SELECT vector_id, idx, COUNT(*) AS n,
           arg_max(val, (loaded_at, record_id)) AS last_val,
           arg_min(val, (loaded_at, record_id)) AS first_val,
           MAX(loaded_at) AS last_at
    FROM r GROUP BY vector_id, idx
),
t AS (SELECT r.vector_id, r.idx, COUNT(*) AS at_last FROM r JOIN e USING (vector_id, idx) WHERE r.loaded_at = e.last_at GROUP BY ALL)
SELECT vector_id, COUNT(*)::BIGINT AS elements, COUNT(*) FILTER (WHERE n > 1)::BIGINT AS corrected,
       COUNT(*) FILTER (WHERE last_val <> first_val)::BIGINT AS changed,
       COUNT(*) FILTER (WHERE at_last > 1)::BIGINT AS ties
FROM e JOIN t USING (vector_id, idx) GROUP BY vector_id
