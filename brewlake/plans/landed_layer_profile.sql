-- Each layer measured on its own: records, columns, partitions and pass or fail.
WITH arrays AS (
  SELECT path, ingest_date, landed_at, CAST(body AS JSON) AS doc
  FROM landed_pages WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
), els AS (
  SELECT path, ingest_date, landed_at, i AS position, json_extract(doc, '$[' || i || ']') AS el
  FROM arrays, range(CAST(json_array_length(doc) AS BIGINT)) AS r(i)
), recs AS (
  SELECT path, ingest_date, landed_at, position,
    json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.name') AS name,
    json_extract_string(el, '$.brewery_type') AS brewery_type,
    json_extract_string(el, '$.address_1') AS address_1, json_extract_string(el, '$.address_2') AS address_2,
    json_extract_string(el, '$.address_3') AS address_3, json_extract_string(el, '$.city') AS city,
    json_extract_string(el, '$.state_province') AS state_province,
    json_extract_string(el, '$.postal_code') AS postal_code, json_extract_string(el, '$.country') AS country,
    TRY_CAST(json_extract_string(el, '$.longitude') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract_string(el, '$.latitude') AS DOUBLE) AS latitude,
    json_extract_string(el, '$.phone') AS phone, json_extract_string(el, '$.website_url') AS website_url,
    json_extract_string(el, '$.state') AS state, json_extract_string(el, '$.street') AS street
  FROM els WHERE json_type(el) = 'OBJECT'
), valid AS (
  SELECT * FROM recs
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, landed_at DESC, path DESC, position DESC) AS rn
  FROM valid
), silver AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
         country, longitude, latitude, phone, website_url, state, street, ingest_date,
         country || '_' || state AS location_partition
  FROM ranked WHERE rn = 1
), gold AS (
  SELECT brewery_type, state, country, CAST(count(*) AS BIGINT) AS count FROM silver GROUP BY ALL
), bronze AS (
  SELECT CAST(coalesce(sum(CASE WHEN length(body) = 0 THEN 0
                       WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY' THEN json_array_length(CASE WHEN json_valid(body) THEN body END)
                       ELSE 1 END), 0) AS BIGINT) AS n
  FROM landed_pages
)
, keys AS (
  SELECT DISTINCT k
  FROM (SELECT unnest(CAST(doc AS JSON[])) AS el FROM arrays) e, unnest(json_keys(el)) AS u(k)
  WHERE json_type(el) = 'OBJECT'
), corrupt AS (
  SELECT count(*) > 0 AS some_corrupt FROM landed_pages
  WHERE length(body) > 0 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END), '') <> 'ARRAY'
)
SELECT 'bronze' AS layer, (SELECT n FROM bronze) AS records,
  CAST((SELECT count(*) FROM keys) + CASE WHEN (SELECT some_corrupt FROM corrupt) THEN 1 ELSE 0 END AS INTEGER) AS columns,
  CAST(NULL AS BIGINT) AS partitions, (SELECT n FROM bronze) > 0 AS passed, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'silver', CAST(count(*) AS BIGINT), 18, CAST(count(DISTINCT location_partition) AS BIGINT), count(*) > 0, NULL FROM silver
UNION ALL
SELECT 'gold', CAST(count(*) AS BIGINT), 4, NULL, count(*) > 0, NULL FROM gold
