-- Per run: planned size against pages and records landed before the first gap.
WITH m AS (
  SELECT run_id, attempt, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS jb FROM source_meta
), totals AS (
  SELECT run_id, arg_max(CAST(json_extract(jb, '$.total') AS BIGINT), attempt) AS total
  FROM m WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.total') IN ('BIGINT', 'UBIGINT')
  GROUP BY run_id
), rt AS (
  SELECT r.*, CAST(coalesce(t.total, 0) AS BIGINT) AS total FROM runs r LEFT JOIN totals t USING (run_id)
), req AS (SELECT DISTINCT * FROM fetch_log
), po AS (
  SELECT run_id, page, CAST(count(*) AS BIGINT) AS attempts,
    CASE WHEN bool_or(status_code = 200 AND error IS NULL AND n_records > 0) THEN 'ok'
         WHEN bool_or(n_records = 0) THEN 'empty' ELSE 'failed' END AS status,
    CAST(CASE WHEN bool_or(status_code = 200 AND error IS NULL AND n_records > 0)
              THEN max(n_records) FILTER (WHERE status_code = 200 AND error IS NULL AND n_records > 0)
              WHEN bool_or(n_records = 0) THEN 0 END AS INTEGER) AS n_records,
    CAST(count(*) FILTER (WHERE error = 'timeout') AS BIGINT) AS timeouts,
    (list(error ORDER BY attempt DESC))[1] AS last_error
  FROM req GROUP BY run_id, page
), waits AS (
  SELECT a.run_id, a.page, CAST(sum(5 * pow(2, a.attempt - 1)) AS BIGINT) AS backoff_s
  FROM req a WHERE a.error = 'timeout'
    AND EXISTS (SELECT 1 FROM req b WHERE b.run_id = a.run_id AND b.page = a.page AND b.attempt > a.attempt)
  GROUP BY a.run_id, a.page
), outcomes AS (
  SELECT po.run_id, po.page, attempts, status, n_records, timeouts,
         CAST(coalesce(w.backoff_s, 0) AS BIGINT) AS backoff_s, last_error
  FROM po LEFT JOIN waits w USING (run_id, page)
), stops AS (
  SELECT run_id, least(
    (SELECT min(page) FROM outcomes o2 WHERE o2.run_id = o.run_id AND o2.status <> 'ok'),
    (SELECT min(p) FROM range(1, (SELECT max(page) FROM outcomes o3 WHERE o3.run_id = o.run_id)) AS r(p)
      WHERE NOT EXISTS (SELECT 1 FROM outcomes o4 WHERE o4.run_id = o.run_id AND o4.page = p))) AS stop
  FROM (SELECT DISTINCT run_id FROM outcomes) o
), kept AS (
  SELECT o.run_id, o.page, o.n_records FROM outcomes o JOIN stops s USING (run_id)
  WHERE o.status = 'ok' AND (s.stop IS NULL OR o.page < s.stop)
)
, landed AS (SELECT run_id, count(*) AS pages_landed, sum(n_records) AS records_landed FROM kept GROUP BY run_id)
SELECT run_id, total, CAST((total + per_page - 1) // per_page AS BIGINT) AS planned_pages,
  CAST(coalesce(pages_landed, 0) AS BIGINT) AS pages_landed, CAST(coalesce(records_landed, 0) AS BIGINT) AS records_landed,
  CASE WHEN total = 0 THEN 'rejected'
       WHEN coalesce(pages_landed, 0) = (total + per_page - 1) // per_page THEN 'complete' ELSE 'partial' END AS status
FROM rt LEFT JOIN landed USING (run_id)
