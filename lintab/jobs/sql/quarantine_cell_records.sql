SELECT DISTINCT ON (record_id) record_id, matrix_id,
    CASE WHEN row_idx IS NULL OR col_idx IS NULL THEN 'null_index'
         WHEN val IS NULL THEN 'null_value'
         ELSE 'non_finite' END AS reason
FROM cell_records
WHERE row_idx IS NULL OR col_idx IS NULL OR val IS NULL OR NOT isfinite(val)
