WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
), vecs AS (
    SELECT vector_id, idx, val FROM vector_records
    WHERE idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
    QUALIFY row_number() OVER (PARTITION BY vector_id, idx ORDER BY loaded_at DESC, record_id DESC) = 1
),
pairs AS (SELECT DISTINCT matrix_id, rhs_vector_id AS vector_id FROM solve_requests)
SELECT p.matrix_id, p.vector_id, c.row_idx AS idx, SUM(c.val * v.val)::DOUBLE AS val
FROM pairs p JOIN cells c USING (matrix_id) JOIN vecs v ON v.vector_id = p.vector_id AND v.idx = c.col_idx
GROUP BY ALL
