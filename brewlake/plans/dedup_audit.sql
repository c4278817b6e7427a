-- Valid rows before and after one row per id, exact copies and the largest id group.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> ''
    AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> ''
    AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), per_id AS (SELECT id, count(*) AS n FROM valid GROUP BY id)
SELECT CAST((SELECT count(*) FROM valid) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM per_id) AS BIGINT) AS rows_after,
       CAST((SELECT count(*) FROM valid) - (SELECT count(*) FROM per_id) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM valid) - (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) AS BIGINT) AS exact_copies,
       CAST((SELECT max(n) FROM per_id) AS BIGINT) AS max_rows_per_id
