-- Silver breweries per website host.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC,
                               landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
  FROM valid
), silver AS (SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1), h AS (
  SELECT id, country, website_url,
    regexp_replace(lower(regexp_extract(website_url, '://([^/:?#]*)', 1)), '^www\.', '') AS host
  FROM silver WHERE website_url IS NOT NULL AND contains(website_url, '://')
)
SELECT host, CAST(count(*) AS BIGINT) AS breweries, CAST(count(DISTINCT country) AS BIGINT) AS countries, min(id) AS example_id
FROM h WHERE host <> '' GROUP BY host
