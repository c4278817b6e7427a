SELECT ingest_date, count(*) AS n_pages, sum(strlen(body))::BIGINT AS n_bytes
FROM landed_pages GROUP BY ingest_date
