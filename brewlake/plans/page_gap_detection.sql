-- Per run, pages below its highest landed page that have no landed file, with neighbours.
WITH landed AS (SELECT DISTINCT run_id, page FROM landed_pages),
top AS (SELECT run_id, max(page) AS top FROM landed GROUP BY run_id),
expected AS (SELECT run_id, CAST(p AS BIGINT) AS page FROM top, range(1, top) AS r(p))
SELECT e.run_id, e.page,
  (SELECT max(l.page) FROM landed l WHERE l.run_id = e.run_id AND l.page < e.page) AS prev_landed,
  (SELECT min(l.page) FROM landed l WHERE l.run_id = e.run_id AND l.page > e.page) AS next_landed
FROM expected e WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.run_id = e.run_id AND l.page = e.page)
