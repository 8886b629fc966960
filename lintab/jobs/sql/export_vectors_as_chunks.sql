WITH vecs AS (
    SELECT vector_id, idx, val FROM vector_records
    WHERE idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
    QUALIFY row_number() OVER (PARTITION BY vector_id, idx ORDER BY loaded_at DESC, record_id DESC) = 1
),
c AS (
    SELECT vector_id, idx - ((idx % 1000) + 1000) % 1000 AS start, idx, val FROM vecs
),
g AS (
    SELECT vector_id, start, MIN(idx) AS lo, MAX(idx) AS hi, COUNT(*) AS n, list(val ORDER BY idx) AS vals
    FROM c GROUP BY vector_id, start
)
SELECT vector_id, start, vals FROM g WHERE lo = start AND hi - lo + 1 = n
