WITH vecs AS (
    SELECT vector_id, idx, val FROM vector_records
    WHERE idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
    QUALIFY row_number() OVER (PARTITION BY vector_id, idx ORDER BY loaded_at DESC, record_id DESC) = 1
), pairs AS (
    SELECT DISTINCT rhs_vector_id, x0_vector_id FROM solve_requests WHERE x0_vector_id IS NOT NULL
)
SELECT p.rhs_vector_id, p.x0_vector_id, b.idx, (b.val + x.val)::DOUBLE AS val
FROM pairs p JOIN vecs b ON b.vector_id = p.rhs_vector_id JOIN vecs x ON x.vector_id = p.x0_vector_id AND x.idx = b.idx
