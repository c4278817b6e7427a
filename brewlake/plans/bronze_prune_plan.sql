-- Silver rows whose record was taken from each landed file, and the files that silver takes none from.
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
)
SELECT path, count(id) AS n_chosen, any_value(octet_length(encode(body))) AS n_bytes, count(id) = 0 AS removable
FROM landed_pages LEFT JOIN (SELECT path, id FROM ranked WHERE rn = 1) USING (path) GROUP BY path
