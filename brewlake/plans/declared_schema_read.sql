-- Records read against the declared schema: values of the wrong JSON kind read as null and are named.
WITH arrays AS (
  SELECT path, CAST(body AS JSON) AS doc FROM landed_pages
  WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
), els AS (
  SELECT path, i AS position, json_extract(doc, '$[' || i || ']') AS el
  FROM arrays, range(CAST(json_array_length(doc) AS BIGINT)) AS r(i)
), m AS (
  SELECT path, CAST(position AS INTEGER) AS position, CASE WHEN json_type(el, '$.id') = 'VARCHAR' THEN json_extract_string(el, '$.id') END AS id, CASE WHEN json_type(el, '$.name') = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS name, CASE WHEN json_type(el, '$.brewery_type') = 'VARCHAR' THEN json_extract_string(el, '$.brewery_type') END AS brewery_type, CASE WHEN json_type(el, '$.address_1') = 'VARCHAR' THEN json_extract_string(el, '$.address_1') END AS address_1, CASE WHEN json_type(el, '$.address_2') = 'VARCHAR' THEN json_extract_string(el, '$.address_2') END AS address_2, CASE WHEN json_type(el, '$.address_3') = 'VARCHAR' THEN json_extract_string(el, '$.address_3') END AS address_3, CASE WHEN json_type(el, '$.city') = 'VARCHAR' THEN json_extract_string(el, '$.city') END AS city, CASE WHEN json_type(el, '$.state_province') = 'VARCHAR' THEN json_extract_string(el, '$.state_province') END AS state_province, CASE WHEN json_type(el, '$.postal_code') = 'VARCHAR' THEN json_extract_string(el, '$.postal_code') END AS postal_code, CASE WHEN json_type(el, '$.country') = 'VARCHAR' THEN json_extract_string(el, '$.country') END AS country, CASE WHEN json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(el, '$.longitude') AS DOUBLE) END AS longitude, CASE WHEN json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(el, '$.latitude') AS DOUBLE) END AS latitude, CASE WHEN json_type(el, '$.phone') = 'VARCHAR' THEN json_extract_string(el, '$.phone') END AS phone, CASE WHEN json_type(el, '$.website_url') = 'VARCHAR' THEN json_extract_string(el, '$.website_url') END AS website_url, CASE WHEN json_type(el, '$.state') = 'VARCHAR' THEN json_extract_string(el, '$.state') END AS state, CASE WHEN json_type(el, '$.street') = 'VARCHAR' THEN json_extract_string(el, '$.street') END AS street,
    list_filter([CASE WHEN NOT (json_type(el, '$.id') IS NULL OR json_type(el, '$.id') = 'NULL' OR json_type(el, '$.id') = 'VARCHAR') THEN 'id' END, CASE WHEN NOT (json_type(el, '$.name') IS NULL OR json_type(el, '$.name') = 'NULL' OR json_type(el, '$.name') = 'VARCHAR') THEN 'name' END, CASE WHEN NOT (json_type(el, '$.brewery_type') IS NULL OR json_type(el, '$.brewery_type') = 'NULL' OR json_type(el, '$.brewery_type') = 'VARCHAR') THEN 'brewery_type' END, CASE WHEN NOT (json_type(el, '$.address_1') IS NULL OR json_type(el, '$.address_1') = 'NULL' OR json_type(el, '$.address_1') = 'VARCHAR') THEN 'address_1' END, CASE WHEN NOT (json_type(el, '$.address_2') IS NULL OR json_type(el, '$.address_2') = 'NULL' OR json_type(el, '$.address_2') = 'VARCHAR') THEN 'address_2' END, CASE WHEN NOT (json_type(el, '$.address_3') IS NULL OR json_type(el, '$.address_3') = 'NULL' OR json_type(el, '$.address_3') = 'VARCHAR') THEN 'address_3' END, CASE WHEN NOT (json_type(el, '$.city') IS NULL OR json_type(el, '$.city') = 'NULL' OR json_type(el, '$.city') = 'VARCHAR') THEN 'city' END, CASE WHEN NOT (json_type(el, '$.state_province') IS NULL OR json_type(el, '$.state_province') = 'NULL' OR json_type(el, '$.state_province') = 'VARCHAR') THEN 'state_province' END, CASE WHEN NOT (json_type(el, '$.postal_code') IS NULL OR json_type(el, '$.postal_code') = 'NULL' OR json_type(el, '$.postal_code') = 'VARCHAR') THEN 'postal_code' END, CASE WHEN NOT (json_type(el, '$.country') IS NULL OR json_type(el, '$.country') = 'NULL' OR json_type(el, '$.country') = 'VARCHAR') THEN 'country' END, CASE WHEN NOT (json_type(el, '$.longitude') IS NULL OR json_type(el, '$.longitude') = 'NULL' OR json_type(el, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 'longitude' END, CASE WHEN NOT (json_type(el, '$.latitude') IS NULL OR json_type(el, '$.latitude') = 'NULL' OR json_type(el, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 'latitude' END, CASE WHEN NOT (json_type(el, '$.phone') IS NULL OR json_type(el, '$.phone') = 'NULL' OR json_type(el, '$.phone') = 'VARCHAR') THEN 'phone' END, CASE WHEN NOT (json_type(el, '$.website_url') IS NULL OR json_type(el, '$.website_url') = 'NULL' OR json_type(el, '$.website_url') = 'VARCHAR') THEN 'website_url' END, CASE WHEN NOT (json_type(el, '$.state') IS NULL OR json_type(el, '$.state') = 'NULL' OR json_type(el, '$.state') = 'VARCHAR') THEN 'state' END, CASE WHEN NOT (json_type(el, '$.street') IS NULL OR json_type(el, '$.street') = 'NULL' OR json_type(el, '$.street') = 'VARCHAR') THEN 'street' END], lambda x: x IS NOT NULL) AS misfit_fields
  FROM els
)
SELECT path, position, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, len(misfit_fields) = 0 AS fits, misfit_fields FROM m
