WITH r AS (
    SELECT DISTINCT ON (record_id) matrix_id, emitted_at, loaded_at,
           epoch_us(loaded_at) - epoch_us(emitted_at) AS d
    FROM cell_records
)
SELECT matrix_id, (TIMESTAMP '1970-01-01' + to_days(CAST(floor(epoch_us(emitted_at) / 86400000000) AS INTEGER)))::DATE AS day,
       COUNT(*)::BIGINT AS records, COUNT(*) FILTER (WHERE d > 86400000000)::BIGINT AS late,
       MAX(floor(d / 1000000))::BIGINT AS max_delay_seconds
FROM r GROUP BY 1, 2
