WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
o AS (
    SELECT v.record_id, v.matrix_id, v.row_idx, v.col_idx,
           (k.n_rows IS NOT NULL AND (v.row_idx < 0 OR v.row_idx >= k.n_rows)) AS ro,
           (k.n_cols IS NOT NULL AND (v.col_idx < 0 OR v.col_idx >= k.n_cols)) AS co
    FROM valid v JOIN matrix_catalog k USING (matrix_id)
)
SELECT record_id, matrix_id, row_idx, col_idx,
       CASE WHEN ro AND co THEN 'both' WHEN ro THEN 'row' ELSE 'col' END AS which
FROM o WHERE ro OR co
