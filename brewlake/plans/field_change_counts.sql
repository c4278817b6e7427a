-- Changes per tracked field between consecutive versions of an id.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), l AS (
  SELECT id, name, brewery_type, address_1, city, state, country, postal_code, phone, website_url, ingest_date, row_number() OVER w AS rn,
    lag(name) OVER w AS p_name, lag(brewery_type) OVER w AS p_brewery_type, lag(address_1) OVER w AS p_address_1, lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(country) OVER w AS p_country, lag(postal_code) OVER w AS p_postal_code, lag(phone) OVER w AS p_phone, lag(website_url) OVER w AS p_website_url
  FROM valid WINDOW w AS (PARTITION BY id ORDER BY ingest_date, updated_at, landed_at, batch_id, page, pos)
), starts AS (
  SELECT * FROM l WHERE rn = 1 OR p_name IS DISTINCT FROM name OR p_brewery_type IS DISTINCT FROM brewery_type OR p_address_1 IS DISTINCT FROM address_1 OR p_city IS DISTINCT FROM city OR p_state IS DISTINCT FROM state OR p_country IS DISTINCT FROM country OR p_postal_code IS DISTINCT FROM postal_code OR p_phone IS DISTINCT FROM phone OR p_website_url IS DISTINCT FROM website_url
), versions AS (
  SELECT id, CAST(row_number() OVER v AS INTEGER) AS version, name, brewery_type, address_1, city, state, country, postal_code, phone, website_url, ingest_date AS valid_from,
         lead(ingest_date) OVER v AS valid_to, lead(ingest_date) OVER v IS NULL AS is_current
  FROM starts WINDOW v AS (PARTITION BY id ORDER BY rn)
), vp AS (
  SELECT id, version, name, brewery_type, address_1, city, state, country, postal_code, phone, website_url, lag(name) OVER v AS p_name, lag(brewery_type) OVER v AS p_brewery_type, lag(address_1) OVER v AS p_address_1, lag(city) OVER v AS p_city, lag(state) OVER v AS p_state, lag(country) OVER v AS p_country, lag(postal_code) OVER v AS p_postal_code, lag(phone) OVER v AS p_phone, lag(website_url) OVER v AS p_website_url
  FROM versions WINDOW v AS (PARTITION BY id ORDER BY version) QUALIFY version > 1
), u AS (
  SELECT 'name' AS field, id, p_name IS DISTINCT FROM name AS ch, name IS NULL AS tn FROM vp
  UNION ALL SELECT 'brewery_type' AS field, id, p_brewery_type IS DISTINCT FROM brewery_type AS ch, brewery_type IS NULL AS tn FROM vp
  UNION ALL SELECT 'address_1' AS field, id, p_address_1 IS DISTINCT FROM address_1 AS ch, address_1 IS NULL AS tn FROM vp
  UNION ALL SELECT 'city' AS field, id, p_city IS DISTINCT FROM city AS ch, city IS NULL AS tn FROM vp
  UNION ALL SELECT 'state' AS field, id, p_state IS DISTINCT FROM state AS ch, state IS NULL AS tn FROM vp
  UNION ALL SELECT 'country' AS field, id, p_country IS DISTINCT FROM country AS ch, country IS NULL AS tn FROM vp
  UNION ALL SELECT 'postal_code' AS field, id, p_postal_code IS DISTINCT FROM postal_code AS ch, postal_code IS NULL AS tn FROM vp
  UNION ALL SELECT 'phone' AS field, id, p_phone IS DISTINCT FROM phone AS ch, phone IS NULL AS tn FROM vp
  UNION ALL SELECT 'website_url' AS field, id, p_website_url IS DISTINCT FROM website_url AS ch, website_url IS NULL AS tn FROM vp
), f AS (SELECT unnest(['name', 'brewery_type', 'address_1', 'city', 'state', 'country', 'postal_code', 'phone', 'website_url']) AS field)
SELECT f.field,
  CAST(count(u.id) FILTER (WHERE u.ch) AS BIGINT) AS changes,
  CAST(count(DISTINCT u.id) FILTER (WHERE u.ch) AS BIGINT) AS breweries,
  CAST(count(u.id) FILTER (WHERE u.ch AND u.tn) AS BIGINT) AS to_null
FROM f LEFT JOIN u USING (field) GROUP BY f.field
