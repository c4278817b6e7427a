-- Per finished run: duration, landed files and bytes, and landing rate.
WITH f AS (
  SELECT run_id, count(*) AS files, sum(octet_length(encode(body))) AS bytes, min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM landed_pages GROUP BY run_id
), d AS (
  SELECT r.run_id, r.source, r.state,
    CAST(epoch_us(r.ended_at) - epoch_us(r.started_at) AS DOUBLE) / 1e6 AS duration_s,
    CAST(coalesce(f.files, 0) AS BIGINT) AS files, CAST(coalesce(f.bytes, 0) AS BIGINT) AS bytes,
    f.first_landed, f.last_landed
  FROM runs r LEFT JOIN f USING (run_id) WHERE r.ended_at IS NOT NULL
)
SELECT *, CASE WHEN duration_s <> 0 THEN CAST(files AS DOUBLE) / (duration_s / 60.0) END AS files_per_min FROM d
