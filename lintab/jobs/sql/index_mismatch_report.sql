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
rowk AS (SELECT DISTINCT matrix_id, row_idx AS idx FROM cells),
allk AS (SELECT matrix_id, row_idx AS idx FROM cells UNION SELECT matrix_id, col_idx FROM cells),
r AS (SELECT request_id, matrix_id, rhs_vector_id, x0_vector_id FROM solve_requests),
a AS (SELECT r.request_id, COUNT(*) AS n FROM r JOIN vecs b ON b.vector_id = r.rhs_vector_id
      WHERE NOT EXISTS (SELECT 1 FROM rowk k WHERE k.matrix_id = r.matrix_id AND k.idx = b.idx) GROUP BY ALL),
b AS (SELECT r.request_id, COUNT(*) AS n FROM r JOIN rowk k ON k.matrix_id = r.matrix_id
      WHERE NOT EXISTS (SELECT 1 FROM vecs v WHERE v.vector_id = r.rhs_vector_id AND v.idx = k.idx) GROUP BY ALL),
c AS (SELECT r.request_id, COUNT(*) AS n FROM r JOIN vecs x ON x.vector_id = r.x0_vector_id
      WHERE NOT EXISTS (SELECT 1 FROM allk k WHERE k.matrix_id = r.matrix_id AND k.idx = x.idx) GROUP BY ALL)
SELECT r.request_id, coalesce(a.n, 0)::BIGINT AS rhs_only, coalesce(b.n, 0)::BIGINT AS rows_without_rhs,
       coalesce(c.n, 0)::BIGINT AS x0_outside
FROM r LEFT JOIN a USING (request_id) LEFT JOIN b USING (request_id) LEFT JOIN c USING (request_id)
