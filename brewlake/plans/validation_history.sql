-- The validation report after each landing day, recomputing silver and gold for every day.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), days AS (SELECT DISTINCT ingest_date AS d FROM brewery_feed),
upto AS (SELECT days.d, v.* FROM days JOIN valid v ON v.ingest_date <= days.d),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d, id ORDER BY ingest_date DESC, updated_at DESC, landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn FROM upto),
silver AS (SELECT *, country || '_' || state AS lp FROM ranked WHERE rn = 1),
agg AS (
  SELECT days.d,
    CAST((SELECT count(*) FROM brewery_feed b WHERE b.ingest_date <= days.d) AS BIGINT) AS bronze_records,
    CAST((SELECT count(*) FROM silver s WHERE s.d = days.d) AS BIGINT) AS silver_records,
    CAST((SELECT count(DISTINCT lp) FROM silver s WHERE s.d = days.d) AS BIGINT) AS silver_partitions,
    CAST((SELECT count(*) FROM (SELECT DISTINCT brewery_type, state, country FROM silver s WHERE s.d = days.d)) AS BIGINT) AS gold_records
  FROM days
)
SELECT d AS ingest_date, bronze_records, silver_records, silver_partitions, gold_records,
  100.0 * CAST(silver_records AS DOUBLE) / CAST(bronze_records AS DOUBLE) AS retention_pct,
  bronze_records > 0 AND silver_records > 0 AND gold_records > 0 AS validation_passed
FROM agg
