WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
),
kinds AS (SELECT matrix_id FROM matrix_catalog WHERE lower(trim(kind)) = 'dense'),
m AS (SELECT c.* FROM cells c JOIN kinds USING (matrix_id)),
r AS (
    SELECT matrix_id, row_idx, MIN(col_idx) AS lo, MAX(col_idx) AS hi, COUNT(*) AS n,
           list(val ORDER BY col_idx) AS vals
    FROM m GROUP BY matrix_id, row_idx
)
SELECT matrix_id, row_idx, vals FROM r WHERE lo = 0 AND hi + 1 = n
