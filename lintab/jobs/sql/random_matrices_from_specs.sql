SELECT spec_id, a.i AS row_idx, b.j AS col_idx,
       (coalesce(matrix_scale, 1.0) * (concat('0x', substr(md5(draw_key::VARCHAR || ':' || a.i::VARCHAR || ':' || b.j::VARCHAR), 1, 13))::BIGINT / 4503599627370496::DOUBLE) + coalesce(matrix_shift, 0.0))::DOUBLE AS val
FROM random_specs, range(0, n) a(i), range(0, n) b(j) WHERE lower(trim(kind)) = 'matrix'
