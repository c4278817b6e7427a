-- Per id: first and last landing, landings, rows and whether it was ever valid.
SELECT id, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
  CAST(count(DISTINCT ingest_date) AS BIGINT) AS n_landings, CAST(count(*) AS BIGINT) AS n_rows,
  bool_or(id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> '') AS ever_valid
FROM brewery_feed WHERE id IS NOT NULL GROUP BY id
