-- One row per object element of every body that is one JSON array, with its position.
WITH arrays AS (
  SELECT path, ingest_date, page, CAST(body AS JSON) AS doc
  FROM landed_pages WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
), els AS (
  SELECT path, ingest_date, page, i AS position, json_extract(doc, '$[' || i || ']') AS el
  FROM arrays, range(CAST(json_array_length(doc) AS BIGINT)) AS r(i)
)
SELECT path, ingest_date, page, CAST(position AS INTEGER) AS position,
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
