WITH r AS (SELECT matrix_id, record_id, COUNT(*) AS copies FROM cell_records GROUP BY ALL)
SELECT matrix_id, SUM(copies)::BIGINT AS rows, COUNT(*)::BIGINT AS records,
       (SUM(copies) - COUNT(*))::BIGINT AS redelivered, MAX(copies)::BIGINT AS worst
FROM r GROUP BY matrix_id
