-- Silver as it stood after the median landing day (lower middle of the distinct days).
WITH days AS (SELECT list_sort(list(DISTINCT ingest_date)) AS l FROM brewery_feed),
cut AS (SELECT l[(len(l) + 1) // 2] AS d FROM days),
valid AS (
  SELECT * FROM brewery_feed, cut
  WHERE ingest_date <= cut.d
    AND id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT * EXCLUDE (d), row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC, landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn FROM valid
)
SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1
