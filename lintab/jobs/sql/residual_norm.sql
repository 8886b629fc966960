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
mids AS (SELECT DISTINCT matrix_id FROM cells),
vids AS (SELECT DISTINCT vector_id FROM vecs),
r AS (
    SELECT request_id, matrix_id, rhs_vector_id, x0_vector_id FROM solve_requests
    WHERE matrix_id IN (SELECT matrix_id FROM mids) AND rhs_vector_id IN (SELECT vector_id FROM vids)
      AND (x0_vector_id IS NULL OR x0_vector_id IN (SELECT vector_id FROM vids))
),
ax AS (
    SELECT r.request_id, c.row_idx AS idx, SUM(c.val * x.val) AS v
    FROM r JOIN cells c USING (matrix_id) JOIN vecs x ON x.vector_id = r.x0_vector_id AND x.idx = c.col_idx GROUP BY ALL
),
b AS (SELECT r.request_id, v.idx, v.val FROM r JOIN vecs v ON v.vector_id = r.rhs_vector_id),
d AS (SELECT coalesce(ax.request_id, b.request_id) AS request_id, coalesce(ax.v, 0.0) - coalesce(b.val, 0.0) AS d
      FROM ax FULL OUTER JOIN b ON ax.request_id = b.request_id AND ax.idx = b.idx)
SELECT r.request_id, coalesce(sqrt(SUM(d.d * d.d)), 0.0)::DOUBLE AS residual_norm
FROM r LEFT JOIN d USING (request_id) GROUP BY r.request_id
