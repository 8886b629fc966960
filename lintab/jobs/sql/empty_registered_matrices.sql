SELECT matrix_id, name, lower(trim(kind)) AS kind, created_at FROM matrix_catalog
WHERE lower(trim(kind)) <> 'rows' AND matrix_id NOT IN (
    SELECT matrix_id FROM cell_records
    WHERE row_idx IS NOT NULL AND col_idx IS NOT NULL AND val IS NOT NULL AND isfinite(val))
