-- The first five valid rows ordered by id and landing position, strings in byte order.
SELECT * FROM brewery_feed
WHERE id IS NOT NULL AND trim(id, ' ') <> ''
  AND name IS NOT NULL AND trim(name, ' ') <> ''
  AND city IS NOT NULL AND trim(city, ' ') <> ''
  AND state IS NOT NULL AND trim(state, ' ') <> ''
  AND country IS NOT NULL AND trim(country, ' ') <> ''
ORDER BY id COLLATE "C", ingest_date, landed_at, batch_id, page, pos
LIMIT 5
