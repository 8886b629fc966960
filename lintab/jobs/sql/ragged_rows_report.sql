WITH w AS (
    SELECT matrix_id, row_idx, vals, label FROM (SELECT DISTINCT * FROM row_arrays)
    QUALIFY row_number() OVER (PARTITION BY matrix_id, row_idx ORDER BY loaded_at DESC, row_key DESC) = 1
),
ok AS (SELECT * FROM w WHERE vals IS NOT NULL AND NOT list_contains(list_transform(vals, lambda e: e IS NULL), true)),
lens AS (SELECT matrix_id, len(vals) AS length, COUNT(*) AS n FROM w WHERE vals IS NOT NULL GROUP BY ALL),
width AS (SELECT matrix_id, arg_max(length, (n, length)) AS width FROM lens GROUP BY matrix_id),
p AS (
    SELECT w.matrix_id, w.row_idx,
           CASE WHEN w.vals IS NULL THEN 'null_array'
                WHEN list_contains(list_transform(w.vals, lambda e: e IS NULL), true) THEN 'null_element'
                WHEN len(w.vals) < width.width THEN 'short'
                WHEN len(w.vals) > width.width THEN 'long' END AS problem,
           len(w.vals)::INTEGER AS length, width.width::INTEGER AS width
    FROM w LEFT JOIN width USING (matrix_id)
)
SELECT * FROM p WHERE problem IS NOT NULL
