WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
),
req AS (SELECT DISTINCT matrix_id FROM solve_requests),
a AS (SELECT c.* FROM cells c JOIN req USING (matrix_id)),
t AS (SELECT matrix_id, col_idx AS row_idx, row_idx AS col_idx, val AS tval FROM a),
b AS (
    SELECT matrix_id, coalesce(a.val, 0.0) AS av, coalesce(t.tval, 0.0) AS tv
    FROM a FULL OUTER JOIN t USING (matrix_id, row_idx, col_idx)
)
SELECT matrix_id, MAX(abs(av - tv))::DOUBLE AS max_abs_diff,
       COUNT(*) FILTER (WHERE abs(av - tv) > 1e-9 * greatest(1.0, abs(av), abs(tv)))::BIGINT AS asymmetric_cells,
       (COUNT(*) FILTER (WHERE abs(av - tv) > 1e-9 * greatest(1.0, abs(av), abs(tv))) = 0) AS symmetric
FROM b GROUP BY matrix_id
