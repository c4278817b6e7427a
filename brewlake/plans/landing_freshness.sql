-- Per source: last run, last success, runs since, and hours since its last landed file.
WITH f AS (SELECT run_id, max(landed_at) AS last_file FROM landed_pages GROUP BY run_id),
now AS (SELECT greatest(max(started_at), max(ended_at), max(last_file)) AS t FROM runs LEFT JOIN f USING (run_id)),
r AS (SELECT runs.*, f.last_file FROM runs LEFT JOIN f USING (run_id)),
g AS (
  SELECT source, CAST(count(*) AS BIGINT) AS runs, max(started_at) AS last_run_started,
    max(started_at) FILTER (WHERE state = 'success') AS last_success_started, max(last_file) AS last_landed_at
  FROM r GROUP BY source
)
SELECT g.source, g.runs, g.last_run_started, g.last_success_started,
  CAST((SELECT count(*) FROM r WHERE r.source = g.source AND (g.last_success_started IS NULL OR r.started_at > g.last_success_started)) AS BIGINT) AS runs_since_success,
  g.last_landed_at,
  CAST(epoch_us((SELECT t FROM now)) - epoch_us(g.last_landed_at) AS DOUBLE) / 3.6e9 AS hours_since_landing,
  g.last_landed_at IS NULL OR CAST(epoch_us((SELECT t FROM now)) - epoch_us(g.last_landed_at) AS DOUBLE) / 3.6e9 > 48.0 AS stale
FROM g
