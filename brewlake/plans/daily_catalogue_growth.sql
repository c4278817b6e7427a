-- Per landing day: ids landed, new, gone since the previous day, and the running total.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), di AS (SELECT DISTINCT ingest_date AS d, id FROM valid),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT d FROM di))
SELECT days.d AS ingest_date,
  CAST((SELECT count(*) FROM di WHERE di.d = days.d) AS BIGINT) AS landed_ids,
  CAST((SELECT count(*) FROM (SELECT id, min(d) AS f FROM di GROUP BY id) WHERE f = days.d) AS BIGINT) AS new_ids,
  CAST((SELECT count(DISTINCT id) FROM di WHERE di.d <= days.d) AS BIGINT) AS cumulative_ids,
  CAST(coalesce((SELECT count(*) FROM di a WHERE a.d = days.p AND NOT EXISTS (SELECT 1 FROM di b WHERE b.d = days.d AND b.id = a.id)), 0) AS BIGINT) AS gone_ids
FROM days
