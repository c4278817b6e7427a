-- Silver counts by country, state and type with subtotals and a grand total.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC,
                               landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
  FROM valid
), silver AS (SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1)
SELECT CAST(3 - grouping(country) - grouping(state) - grouping(brewery_type) AS INTEGER) AS level,
  country, state, brewery_type, CAST(count(*) AS BIGINT) AS count
FROM silver GROUP BY ROLLUP (country, state, brewery_type)
