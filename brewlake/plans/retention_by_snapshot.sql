-- Per landing day, silver-to-bronze retention over all history so far.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), days AS (SELECT DISTINCT ingest_date AS d FROM brewery_feed),
c AS (
  SELECT d,
    CAST((SELECT count(*) FROM brewery_feed b WHERE b.ingest_date <= d) AS BIGINT) AS bronze_rows,
    CAST((SELECT count(DISTINCT id) FROM valid v WHERE v.ingest_date <= d) AS BIGINT) AS silver_rows
  FROM days
)
SELECT d AS ingest_date, bronze_rows, silver_rows, 100.0 * CAST(silver_rows AS DOUBLE) / CAST(bronze_rows AS DOUBLE) AS retention_pct FROM c
