-- Landed files whose body is not one complete JSON array of objects, with the reason.
WITH v AS (
  SELECT p.*, r.source, CASE WHEN json_valid(body) THEN body END AS jb
  FROM landed_pages p LEFT JOIN runs r USING (run_id)
), a AS (
  SELECT *, CASE WHEN json_type(jb) = 'ARRAY' THEN jb END AS arr FROM v
), k AS (
  SELECT *,
    CASE WHEN length(body) = 0 THEN 'zero_bytes'
         WHEN jb IS NULL THEN 'not_json'
         WHEN arr IS NULL THEN 'not_array'
         WHEN EXISTS (SELECT 1 FROM unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS t(i)
                      WHERE json_type(json_extract(arr, '$[' || i || ']')) <> 'OBJECT') THEN 'not_array'
    END AS reason
  FROM a
)
SELECT path, run_id, page, ingest_date, source, reason, CAST(length(body) AS BIGINT) AS n_chars
FROM k WHERE reason IS NOT NULL
