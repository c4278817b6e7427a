-- Change of each source's reported total from one run to the next.
WITH m AS (
  SELECT run_id, attempt, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS jb FROM source_meta
), totals AS (
  SELECT run_id, arg_max(CAST(json_extract(jb, '$.total') AS BIGINT), attempt) AS total
  FROM m WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.total') IN ('BIGINT', 'UBIGINT')
  GROUP BY run_id
), rt AS (
  SELECT r.*, CAST(coalesce(t.total, 0) AS BIGINT) AS total FROM runs r LEFT JOIN totals t USING (run_id)
)
, pos AS (SELECT *, lag(total) OVER (PARTITION BY source ORDER BY started_at, run_id) AS prev_total FROM rt WHERE total > 0)
SELECT run_id, source, started_at, total, prev_total, total - prev_total AS delta,
  100.0 * CAST(total - prev_total AS DOUBLE) / CAST(prev_total AS DOUBLE) AS pct_change
FROM pos
