WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
c AS (SELECT matrix_id, row_idx, col_idx, SUM(val) AS val, COUNT(*) AS n, MAX(loaded_at) AS loaded FROM valid GROUP BY ALL),
p AS (
    SELECT matrix_id, SUM(n)::BIGINT AS records, COUNT(*)::BIGINT AS cells,
           COUNT(*) FILTER (WHERE val = 0)::BIGINT AS zero_cells,
           COUNT(DISTINCT row_idx)::BIGINT AS n_rows, COUNT(DISTINCT col_idx)::BIGINT AS n_cols,
           MIN(val)::DOUBLE AS min_val, MAX(val)::DOUBLE AS max_val, MAX(loaded) AS last_loaded
    FROM c GROUP BY matrix_id
)
SELECT p.*, (k.matrix_id IS NOT NULL) AS registered, lower(trim(k.kind)) AS kind
FROM p LEFT JOIN matrix_catalog k USING (matrix_id)
