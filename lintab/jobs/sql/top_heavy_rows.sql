WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
),
per_row AS (SELECT matrix_id, row_idx, COUNT(*) AS cells FROM cells GROUP BY matrix_id, row_idx),
ranked AS (
    SELECT matrix_id, row_idx, cells,
           row_number() OVER (PARTITION BY matrix_id ORDER BY cells DESC, row_idx ASC) AS rnk,
           SUM(cells) OVER (PARTITION BY matrix_id) AS total
    FROM per_row
)
SELECT matrix_id, rnk::INTEGER AS rank, row_idx, cells::BIGINT AS cells, (cells / total)::DOUBLE AS share
FROM ranked WHERE rnk <= 5
