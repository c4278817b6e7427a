-- Postal code formats per country, with shares and the smallest example.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC,
                               landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
  FROM valid
), silver AS (SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1), s AS (
  SELECT country, postal_code, regexp_replace(regexp_replace(postal_code, '\p{L}', 'A', 'g'), '[0-9]', '9', 'g') AS shape FROM silver
), g AS (SELECT country, shape, count(*) AS n, min(postal_code) AS example FROM s GROUP BY ALL)
SELECT country, shape, CAST(n AS BIGINT) AS n, 100.0 * CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY country) AS DOUBLE) AS share_pct, example FROM g
