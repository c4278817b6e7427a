-- Gold counts of each landing day's own snapshot, with shares of the day.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), snaps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ingest_date, id ORDER BY updated_at DESC, landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
    FROM valid) WHERE rn = 1
), g AS (SELECT ingest_date, brewery_type, state, country, count(*) AS c FROM snaps GROUP BY ALL)
SELECT ingest_date, brewery_type, state, country, CAST(c AS BIGINT) AS count,
  100.0 * CAST(c AS DOUBLE) / CAST(sum(c) OVER (PARTITION BY ingest_date) AS DOUBLE) AS share_pct
FROM g
