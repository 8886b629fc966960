WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
),
kinds AS (SELECT matrix_id FROM matrix_catalog WHERE lower(trim(kind)) = 'general'),
m AS (SELECT c.* FROM cells c JOIN kinds USING (matrix_id))
SELECT a.matrix_id, a.col_idx AS col_a, b.col_idx AS col_b, SUM(a.val * b.val)::DOUBLE AS val
FROM m a JOIN m b ON a.matrix_id = b.matrix_id AND a.row_idx = b.row_idx
GROUP BY a.matrix_id, a.col_idx, b.col_idx
