SELECT matrix_id, COUNT(DISTINCT record_id)::BIGINT AS records, MIN(emitted_at) AS first_emitted,
       MAX(emitted_at) AS last_emitted, MAX(loaded_at) AS last_loaded
FROM cell_records WHERE matrix_id NOT IN (SELECT matrix_id FROM matrix_catalog) GROUP BY matrix_id
