WITH e AS (
    SELECT vector_id, chunk_id, loaded_at, start + i - 1 AS idx, vals[i] AS val
    FROM (SELECT *, generate_subscripts(vals, 1) AS i FROM vector_chunks)
),
w AS (
    SELECT vector_id, idx, val FROM e
    QUALIFY row_number() OVER (PARTITION BY vector_id, idx ORDER BY loaded_at DESC, chunk_id DESC) = 1
)
SELECT vector_id, idx, val FROM w WHERE val IS NOT NULL
