-- Per text column of silver: nulls, blanks, stray outer white space, distinct values and lengths.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC,
                               landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
  FROM valid
), silver AS (SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1), t AS (SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, phone, website_url, state, street FROM silver), u AS (
  SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR "column" IN (id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, phone, website_url, state, street))
)
SELECT "column",
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS n_null,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') = '') AS BIGINT) AS n_blank,
  CAST(count(*) FILTER (WHERE regexp_matches(v, '^[\t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(v, '[\t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) AS BIGINT) AS n_other_space,
  CAST(count(DISTINCT v) AS BIGINT) AS n_distinct,
  CAST(min(length(v)) AS INTEGER) AS min_len, CAST(max(length(v)) AS INTEGER) AS max_len
FROM u GROUP BY "column"
