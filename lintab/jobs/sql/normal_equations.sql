WITH w AS (
    SELECT matrix_id, row_idx, vals, label FROM (SELECT DISTINCT * FROM row_arrays)
    QUALIFY row_number() OVER (PARTITION BY matrix_id, row_idx ORDER BY loaded_at DESC, row_key DESC) = 1
),
ok AS (SELECT * FROM w WHERE vals IS NOT NULL AND NOT list_contains(list_transform(vals, lambda e: e IS NULL), true)),
fit AS (SELECT * FROM ok WHERE label IS NOT NULL),
k AS (SELECT matrix_id, MAX(len(vals)) AS k FROM fit GROUP BY matrix_id),
cells AS (SELECT matrix_id, row_idx, i - 1 AS j, vals[i] AS v, label FROM (SELECT *, generate_subscripts(vals, 1) AS i FROM fit)),
pairs AS (
    SELECT k.matrix_id, a.i, b.j FROM k, range(0, k.k) a(i), range(0, k.k) b(j)
),
g AS (
    SELECT x.matrix_id, x.j AS i, y.j AS j, SUM(x.v * y.v) AS val
    FROM cells x JOIN cells y ON x.matrix_id = y.matrix_id AND x.row_idx = y.row_idx GROUP BY ALL
)
SELECT p.matrix_id, 'gram' AS part, p.i::BIGINT AS i, p.j::BIGINT AS j, coalesce(g.val, 0.0)::DOUBLE AS val
FROM pairs p LEFT JOIN g ON g.matrix_id = p.matrix_id AND g.i = p.i AND g.j = p.j
UNION ALL
SELECT r.matrix_id, 'rhs', r.i::BIGINT, NULL::BIGINT, coalesce(s.val, 0.0)::DOUBLE
FROM (SELECT k.matrix_id, a.i FROM k, range(0, k.k) a(i)) r
LEFT JOIN (SELECT matrix_id, j AS i, SUM(v * label) AS val FROM cells GROUP BY ALL) s USING (matrix_id, i)
