WITH s AS (SELECT * FROM random_specs WHERE lower(trim(kind)) = 'spd'),
m AS (SELECT spec_id, a.i, b.j, (concat('0x', substr(md5(draw_key::VARCHAR || ':' || a.i::VARCHAR || ':' || b.j::VARCHAR), 1, 13))::BIGINT / 4503599627370496::DOUBLE) AS u
      FROM s, range(0, n) a(i), range(0, n) b(j))
SELECT x.spec_id, x.i AS row_idx, y.i AS col_idx,
       (coalesce(s.matrix_scale, 1.0) * SUM(x.u * y.u) + coalesce(s.matrix_shift, 0.0))::DOUBLE AS val
FROM m x JOIN m y ON x.spec_id = y.spec_id AND x.j = y.j JOIN s ON s.spec_id = x.spec_id
GROUP BY x.spec_id, x.i, y.i, s.matrix_scale, s.matrix_shift
