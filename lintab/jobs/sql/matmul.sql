WITH valid AS (
    SELECT DISTINCT ON (record_id) record_id, matrix_id, row_idx, col_idx, val, loaded_at
    FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val)
),
cells AS (
    SELECT matrix_id, row_idx, col_idx, SUM(val)::DOUBLE AS val, COUNT(*)::BIGINT AS n_records
    FROM valid GROUP BY matrix_id, row_idx, col_idx
),
req AS (SELECT request_id, left_matrix_id, right_matrix_id, transpose_left FROM product_requests),
l AS (
    SELECT r.request_id,
           CASE WHEN r.transpose_left THEN c.col_idx ELSE c.row_idx END AS i,
           CASE WHEN r.transpose_left THEN c.row_idx ELSE c.col_idx END AS j,
           c.val
    FROM req r JOIN cells c ON c.matrix_id = r.left_matrix_id
),
rt AS (SELECT r.request_id, c.row_idx AS j, c.col_idx AS k, c.val FROM req r JOIN cells c ON c.matrix_id = r.right_matrix_id)
SELECT l.request_id, l.i AS row_idx, rt.k AS col_idx, SUM(l.val * rt.val)::DOUBLE AS val
FROM l JOIN rt ON l.request_id = rt.request_id AND l.j = rt.j
GROUP BY l.request_id, l.i, rt.k
