-- Planned page numbers of each run from the total its metadata reported.
WITH m AS (
  SELECT run_id, attempt, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS jb FROM source_meta
), totals AS (
  SELECT run_id, arg_max(CAST(json_extract(jb, '$.total') AS BIGINT), attempt) AS total
  FROM m WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.total') IN ('BIGINT', 'UBIGINT')
  GROUP BY run_id
), rt AS (
  SELECT r.*, CAST(coalesce(t.total, 0) AS BIGINT) AS total FROM runs r LEFT JOIN totals t USING (run_id)
)
SELECT run_id, CAST(p AS BIGINT) AS page, total, per_page
FROM rt, range(1, (total + per_page - 1) // per_page + 1) AS r(p)
WHERE total > 0
