WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
),
per AS (SELECT matrix_id, COUNT(*) AS n FROM cells GROUP BY matrix_id)
SELECT lower(trim(kind)) AS kind, COUNT(*)::BIGINT AS registered, COUNT(per.n)::BIGINT AS with_cells,
       coalesce(SUM(per.n), 0)::BIGINT AS cells
FROM matrix_catalog LEFT JOIN per USING (matrix_id) GROUP BY 1
