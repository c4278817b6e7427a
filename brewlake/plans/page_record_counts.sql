-- Per landed file: kind of body, elements and distinct ids of arrays, and whether it spans lines.
WITH v AS (
  SELECT path, body, CASE WHEN json_valid(body) THEN body END AS jb FROM landed_pages
), k AS (
  SELECT path, body, CASE WHEN json_type(jb) = 'ARRAY' THEN jb END AS arr,
    CASE WHEN length(body) = 0 THEN 'empty'
         WHEN json_type(jb) = 'ARRAY' THEN 'array' ELSE 'corrupt' END AS kind
  FROM v
)
SELECT path, kind,
  CAST(json_array_length(arr) AS INTEGER) AS n_records,
  CASE WHEN kind = 'array' THEN CAST((SELECT count(DISTINCT x) FROM unnest(json_extract_string(arr, '$[*].id')) AS t(x)) AS INTEGER) END AS n_distinct_ids,
  contains(body, chr(10)) AS multiline
FROM k
