-- Bronze record rows whose id, name, city, state and country are non-null and
-- non-empty after stripping U+0020 spaces at both ends.
SELECT * FROM brewery_feed
WHERE id IS NOT NULL AND trim(id, ' ') <> ''
  AND name IS NOT NULL AND trim(name, ' ') <> ''
  AND city IS NOT NULL AND trim(city, ' ') <> ''
  AND state IS NOT NULL AND trim(state, ' ') <> ''
  AND country IS NOT NULL AND trim(country, ' ') <> ''
