WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
)
SELECT matrix_id, row_idx, col_idx, val, n_records FROM cells
