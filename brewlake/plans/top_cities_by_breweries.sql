-- Ten cities with most silver breweries per country, ties kept.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC,
                               landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
  FROM valid
), silver AS (SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1), c AS (SELECT country, city, count(*) AS n FROM silver WHERE city IS NOT NULL GROUP BY ALL),
r AS (SELECT country, city, CAST(n AS BIGINT) AS count, CAST(rank() OVER (PARTITION BY country ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
