WITH r AS (SELECT lower(trim(requested_by)) AS requester, * FROM solve_requests),
s AS (SELECT requester, matrix_id, rhs_vector_id, x0_vector_id, tol, max_iter, COUNT(*) AS n,
             MIN(requested_at) AS f, MAX(requested_at) AS l FROM r GROUP BY ALL)
SELECT requester, SUM(n)::BIGINT AS requests, COUNT(*)::BIGINT AS distinct_systems,
       (SUM(n) - COUNT(*))::BIGINT AS resubmissions, MIN(f) AS first_at, MAX(l) AS last_at
FROM s GROUP BY requester
