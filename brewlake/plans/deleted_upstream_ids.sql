-- Silver ids absent from the latest landing, with days since last seen.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC, landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn FROM valid
), silver AS (SELECT * FROM ranked WHERE rn = 1),
l AS (SELECT max(ingest_date) AS l FROM brewery_feed)
SELECT id, name, state, country, ingest_date AS last_seen,
  CAST(date_diff('day', strptime(ingest_date, '%Y%m%d'), strptime((SELECT l FROM l), '%Y%m%d')) AS INTEGER) AS days_missing
FROM silver WHERE id NOT IN (SELECT id FROM brewery_feed WHERE ingest_date = (SELECT l FROM l) AND id IS NOT NULL)
