-- Planned pages not yet fetched by runs that stopped mid-way.
WITH m AS (
  SELECT run_id, attempt, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS jb FROM source_meta
), totals AS (
  SELECT run_id, arg_max(CAST(json_extract(jb, '$.total') AS BIGINT), attempt) AS total
  FROM m WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.total') IN ('BIGINT', 'UBIGINT')
  GROUP BY run_id
), rt AS (
  SELECT r.*, CAST(coalesce(t.total, 0) AS BIGINT) AS total FROM runs r LEFT JOIN totals t USING (run_id)
)
, req AS (SELECT DISTINCT * FROM fetch_log)
, stopped AS (SELECT * FROM rt WHERE state = 'running' AND ended_at IS NULL)
, ends AS (SELECT run_id, min(page) AS e FROM req WHERE n_records = 0 GROUP BY run_id)
, plan AS (
  SELECT s.run_id, CAST(p AS BIGINT) AS page FROM stopped s, range(1, (s.total + s.per_page - 1) // s.per_page + 1) AS r(p)
  WHERE s.total > 0
)
SELECT plan.run_id, plan.page,
  CAST((SELECT count(DISTINCT request_id) FROM req WHERE req.run_id = plan.run_id AND req.page = plan.page) AS BIGINT) AS attempts_so_far
FROM plan LEFT JOIN ends USING (run_id)
WHERE (ends.e IS NULL OR plan.page < ends.e)
  AND NOT EXISTS (SELECT 1 FROM req WHERE req.run_id = plan.run_id AND req.page = plan.page
                  AND req.status_code = 200 AND req.error IS NULL AND req.n_records > 0)
