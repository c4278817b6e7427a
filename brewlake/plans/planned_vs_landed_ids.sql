-- Per run, the reported total against the distinct ids in its landed array bodies.
WITH m AS (
  SELECT run_id, attempt, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS jb FROM source_meta
), totals AS (
  SELECT run_id, arg_max(CAST(json_extract(jb, '$.total') AS BIGINT), attempt) AS total
  FROM m WHERE json_type(jb) = 'OBJECT' AND json_type(jb, '$.total') IN ('BIGINT', 'UBIGINT')
  GROUP BY run_id
), rt AS (
  SELECT r.*, CAST(coalesce(t.total, 0) AS BIGINT) AS total FROM runs r LEFT JOIN totals t USING (run_id)
), arrays AS (
  SELECT run_id, CAST(body AS JSON) AS doc FROM landed_pages
  WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
), els AS (
  SELECT run_id, json_extract_string(doc, '$[' || i || '].id') AS id
  FROM arrays, range(CAST(json_array_length(doc) AS BIGINT)) AS r(i)
), per_run AS (SELECT run_id, count(*) AS n, count(DISTINCT id) AS d FROM els GROUP BY run_id)
SELECT run_id, total, CAST(coalesce(n, 0) AS BIGINT) AS landed_records, CAST(coalesce(d, 0) AS BIGINT) AS distinct_ids,
  total - CAST(coalesce(d, 0) AS BIGINT) AS missing, total > 0 AND coalesce(d, 0) >= total AS complete
FROM rt LEFT JOIN per_run USING (run_id)
