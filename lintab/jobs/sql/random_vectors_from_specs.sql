SELECT spec_id, r.i AS idx,
       (coalesce(vector_scale, 1.0) * (concat('0x', substr(md5(draw_key::VARCHAR || ':' || r.i::VARCHAR), 1, 13))::BIGINT / 4503599627370496::DOUBLE) + coalesce(vector_shift, 0.0))::DOUBLE AS val
FROM random_specs, range(0, n) r(i) WHERE lower(trim(kind)) = 'vector'
