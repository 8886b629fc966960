WITH w AS (
    SELECT matrix_id, row_idx, vals, label FROM (SELECT DISTINCT * FROM row_arrays)
    QUALIFY row_number() OVER (PARTITION BY matrix_id, row_idx ORDER BY loaded_at DESC, row_key DESC) = 1
),
ok AS (SELECT * FROM w WHERE vals IS NOT NULL AND NOT list_contains(list_transform(vals, lambda e: e IS NULL), true))
SELECT matrix_id, row_idx, (i - 1)::BIGINT AS col_idx, vals[i] AS val
FROM (SELECT *, generate_subscripts(vals, 1) AS i FROM ok)
