-- Ids added, removed and changed between consecutive landing days.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), snaps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ingest_date, id ORDER BY updated_at DESC, landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
    FROM valid) WHERE rn = 1
),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT ingest_date AS d FROM brewery_feed)),
pairs AS (SELECT d, p FROM days WHERE p IS NOT NULL),
cur AS (SELECT pairs.d, pairs.p, s.* FROM pairs JOIN snaps s ON s.ingest_date = pairs.d),
prv AS (SELECT pairs.d, pairs.p, s.* FROM pairs JOIN snaps s ON s.ingest_date = pairs.p),
j AS (
  SELECT coalesce(cur.d, prv.d) AS d, coalesce(cur.p, prv.p) AS p, coalesce(cur.id, prv.id) AS id,
         cur.id IS NOT NULL AS in_c, prv.id IS NOT NULL AS in_p,
         list_filter([CASE WHEN cur.name IS DISTINCT FROM prv.name THEN 'name' END, CASE WHEN cur.brewery_type IS DISTINCT FROM prv.brewery_type THEN 'brewery_type' END, CASE WHEN cur.address_1 IS DISTINCT FROM prv.address_1 THEN 'address_1' END, CASE WHEN cur.city IS DISTINCT FROM prv.city THEN 'city' END, CASE WHEN cur.state IS DISTINCT FROM prv.state THEN 'state' END, CASE WHEN cur.country IS DISTINCT FROM prv.country THEN 'country' END, CASE WHEN cur.postal_code IS DISTINCT FROM prv.postal_code THEN 'postal_code' END, CASE WHEN cur.phone IS DISTINCT FROM prv.phone THEN 'phone' END, CASE WHEN cur.website_url IS DISTINCT FROM prv.website_url THEN 'website_url' END], lambda x: x IS NOT NULL) AS diff
  FROM cur FULL OUTER JOIN prv ON cur.d = prv.d AND cur.id = prv.id
)
SELECT d AS ingest_date, p AS prev_date, id,
  CASE WHEN NOT in_p THEN 'added' WHEN NOT in_c THEN 'removed' ELSE 'changed' END AS status,
  CASE WHEN in_p AND in_c THEN diff ELSE []::VARCHAR[] END AS changed_fields
FROM j WHERE NOT in_p OR NOT in_c OR len(diff) > 0
