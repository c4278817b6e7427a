-- Every key of every object element over the landed arrays, with its JSON kind and first landing day.
WITH arrays AS (
  SELECT ingest_date, CAST(body AS JSON) AS doc FROM landed_pages
  WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
), els AS (
  SELECT ingest_date, json_extract(doc, '$[' || i || ']') AS el
  FROM arrays, range(CAST(json_array_length(doc) AS BIGINT)) AS r(i)
), kv AS (
  SELECT ingest_date, k AS field, json_type(json_extract(el, '$."' || k || '"')) AS t
  FROM els, unnest(json_keys(el)) AS u(k) WHERE json_type(el) = 'OBJECT'
)
SELECT field,
  CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0 THEN 'null'
       WHEN count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) = count(*) FILTER (WHERE t <> 'NULL') THEN 'number'
       WHEN count(*) FILTER (WHERE t = 'VARCHAR') = count(*) FILTER (WHERE t <> 'NULL') THEN 'string'
       ELSE 'mixed' END AS json_type,
  CAST(count(*) AS BIGINT) AS n_present,
  CAST(count(*) FILTER (WHERE t = 'NULL') AS BIGINT) AS n_null,
  min(ingest_date) AS first_ingest_date
FROM kv GROUP BY field
