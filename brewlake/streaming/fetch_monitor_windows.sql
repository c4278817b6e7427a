-- Requests per source in 10-minute windows aligned to the hour.
WITH req AS (SELECT DISTINCT f.*, r.source FROM fetch_log f LEFT JOIN runs r USING (run_id))
SELECT source, time_bucket(INTERVAL 10 MINUTE, requested_at) AS window_start, CAST(count(*) AS BIGINT) AS requests,
  CAST(count(error) AS BIGINT) AS errors, CAST(count(*) FILTER (WHERE error = 'timeout') AS BIGINT) AS timeouts,
  CAST(count(*) FILTER (WHERE attempt > 1) AS BIGINT) AS retries, max(latency_ms) AS max_latency_ms
FROM req GROUP BY ALL
