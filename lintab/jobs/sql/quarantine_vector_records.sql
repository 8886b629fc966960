SELECT DISTINCT ON (record_id) record_id, vector_id,
    CASE WHEN idx IS NULL THEN 'null_index' WHEN val IS NULL THEN 'null_value' ELSE 'non_finite' END AS reason
FROM vector_records WHERE idx IS NULL OR val IS NULL OR NOT isfinite(val)
