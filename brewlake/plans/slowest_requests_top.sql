-- The ten slowest answered requests per source.
WITH req AS (SELECT DISTINCT f.*, r.source FROM fetch_log f LEFT JOIN runs r USING (run_id) WHERE f.status_code IS NOT NULL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY latency_ms DESC, request_id) AS INTEGER) AS rank FROM req)
SELECT source, rank, request_id, run_id, page, attempt, latency_ms, status_code FROM ranked WHERE rank <= 10
