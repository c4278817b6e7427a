-- Null and blank required fields per landing day.
SELECT ingest_date, field, count(*) AS rows,
  count(*) FILTER (value IS NULL) AS n_null,
  count(*) FILTER (trim(value, ' ') = '') AS n_blank,
  100.0::DOUBLE * (count(*) FILTER (value IS NULL) + count(*) FILTER (trim(value, ' ') = '')) / count(*) AS rejected_pct
FROM (
  SELECT ingest_date, unnest(['id', 'name', 'city', 'state', 'country']) AS field,
         unnest([id, name, city, state, country]) AS value FROM brewery_feed
) GROUP BY ALL
