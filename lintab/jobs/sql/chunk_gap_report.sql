WITH iv AS (SELECT vector_id, start AS lo, start + len(vals) - 1 AS hi FROM vector_chunks WHERE len(vals) > 0),
w AS (
    SELECT vector_id, lo, MAX(hi) OVER (PARTITION BY vector_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM iv
)
SELECT vector_id, reach + 1 AS gap_start, lo - 1 AS gap_end, (lo - reach - 1)::BIGINT AS size
FROM w WHERE reach IS NOT NULL AND lo > reach + 1
