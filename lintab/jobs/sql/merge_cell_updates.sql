WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
),
w AS (
    SELECT matrix_id, row_idx, col_idx, new_val FROM cell_updates
    QUALIFY row_number() OVER (PARTITION BY matrix_id, row_idx, col_idx ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT matrix_id, row_idx, col_idx,
       (CASE WHEN w.matrix_id IS NOT NULL THEN w.new_val ELSE c.val END)::DOUBLE AS val
FROM cells c FULL OUTER JOIN w USING (matrix_id, row_idx, col_idx)
WHERE w.matrix_id IS NULL OR w.new_val IS NOT NULL
