-- Rows older than a version of the same id landed on an earlier day.
WITH r AS (SELECT DISTINCT id, ingest_date, batch_id, page, pos, updated_at FROM brewery_feed WHERE id IS NOT NULL),
s AS (SELECT r.*, (SELECT max(o.updated_at) FROM r o WHERE o.id = r.id AND o.ingest_date < r.ingest_date) AS newest_seen FROM r)
SELECT id, ingest_date, batch_id, page, pos, updated_at, newest_seen,
  CAST((epoch_us(newest_seen) - epoch_us(updated_at)) // 1000000 AS BIGINT) AS lag_seconds
FROM s WHERE updated_at < newest_seen
