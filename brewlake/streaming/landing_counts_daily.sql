-- Rows and distinct ids per landing day and country.
SELECT ingest_date, country, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
FROM brewery_feed GROUP BY ALL
