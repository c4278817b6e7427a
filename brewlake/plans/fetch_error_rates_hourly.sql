-- Requests and failures per source and UTC hour.
WITH req AS (SELECT DISTINCT f.*, r.source FROM fetch_log f LEFT JOIN runs r USING (run_id))
SELECT source, date_trunc('hour', requested_at) AS hour, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(error) AS BIGINT) AS errors,
  CAST(count(*) FILTER (WHERE error = 'timeout') AS BIGINT) AS timeouts,
  CAST(count(*) FILTER (WHERE starts_with(error, 'http_')) AS BIGINT) AS http_errors,
  CAST(count(*) FILTER (WHERE error IS NOT NULL AND error <> 'timeout' AND NOT starts_with(error, 'http_')) AS BIGINT) AS other_errors,
  CAST(count(error) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate,
  max(latency_ms) AS max_latency_ms
FROM req GROUP BY ALL
