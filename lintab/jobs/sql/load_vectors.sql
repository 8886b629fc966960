WITH vecs AS (
    SELECT vector_id, idx, val FROM vector_records
    WHERE idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
    QUALIFY row_number() OVER (PARTITION BY vector_id, idx ORDER BY loaded_at DESC, record_id DESC) = 1
)
SELECT vector_id, idx, val FROM vecs
