WITH w AS (
    SELECT matrix_id, row_idx, vals FROM (SELECT DISTINCT * FROM row_arrays)
    QUALIFY row_number() OVER (PARTITION BY matrix_id, row_idx ORDER BY loaded_at DESC, row_key DESC) = 1
),
ok AS (SELECT * FROM w WHERE vals IS NOT NULL AND NOT list_contains(list_transform(vals, lambda e: e IS NULL), true)),
cells AS (SELECT matrix_id, row_idx, i - 1 AS j, vals[i] AS v FROM (SELECT *, generate_subscripts(vals, 1) AS i FROM ok)),
lengths AS (SELECT matrix_id, j, sqrt(SUM(v * v)) AS l FROM cells GROUP BY ALL HAVING SUM(v * v) > 0),
dots AS (
    SELECT x.matrix_id, x.j AS a, y.j AS b, SUM(x.v * y.v) AS d
    FROM cells x JOIN cells y ON x.matrix_id = y.matrix_id AND x.row_idx = y.row_idx GROUP BY ALL
)
SELECT la.matrix_id, la.j::BIGINT AS col_a, lb.j::BIGINT AS col_b, (coalesce(d.d, 0.0) / (la.l * lb.l))::DOUBLE AS cosine
FROM lengths la JOIN lengths lb ON la.matrix_id = lb.matrix_id
LEFT JOIN dots d ON d.matrix_id = la.matrix_id AND d.a = la.j AND d.b = lb.j
