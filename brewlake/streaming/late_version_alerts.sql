-- Rows older than a version of the same id received at a strictly earlier landing time.
WITH r AS (SELECT DISTINCT id, batch_id, page, pos, landed_at, updated_at FROM brewery_feed WHERE id IS NOT NULL),
s AS (SELECT r.*, (SELECT max(o.updated_at) FROM r o WHERE o.id = r.id AND o.landed_at < r.landed_at) AS newest_seen FROM r)
SELECT id, batch_id, page, pos, landed_at, updated_at, newest_seen FROM s WHERE updated_at < newest_seen
