-- Rows before and after the required-field filter, with failures per field.
WITH f AS (
  SELECT
    (id IS NULL OR trim(id, ' ') = '') AS id_bad,
    (name IS NULL OR trim(name, ' ') = '') AS name_bad,
    (city IS NULL OR trim(city, ' ') = '') AS city_bad,
    (state IS NULL OR trim(state, ' ') = '') AS state_bad,
    (country IS NULL OR trim(country, ' ') = '') AS country_bad
  FROM brewery_feed
), c AS (
  SELECT CAST(count(*) AS BIGINT) AS rows_in,
         CAST(count(*) FILTER (WHERE NOT (id_bad OR name_bad OR city_bad OR state_bad OR country_bad)) AS BIGINT) AS rows_valid,
         CAST(count(*) FILTER (WHERE id_bad) AS BIGINT) AS id_failed,
         CAST(count(*) FILTER (WHERE name_bad) AS BIGINT) AS name_failed,
         CAST(count(*) FILTER (WHERE city_bad) AS BIGINT) AS city_failed,
         CAST(count(*) FILTER (WHERE state_bad) AS BIGINT) AS state_failed,
         CAST(count(*) FILTER (WHERE country_bad) AS BIGINT) AS country_failed
  FROM f
)
SELECT rows_in, rows_valid, rows_in - rows_valid AS rows_dropped, id_failed, name_failed,
       city_failed, state_failed, country_failed,
       CASE WHEN rows_in = 0 THEN NULL ELSE 100.0 * CAST(rows_valid AS DOUBLE) / CAST(rows_in AS DOUBLE) END AS retention_pct
FROM c
