-- Ids in the newest landing of each source, compared for every pair of sources.
WITH newest AS (
  SELECT source, max(ingest_date) AS ingest_date FROM source_listings GROUP BY source
), listed AS (
  SELECT DISTINCT source, id FROM source_listings JOIN newest USING (source, ingest_date)
  WHERE id IS NOT NULL AND trim(id, ' ') <> ''
), pairs AS (
  SELECT a.source AS source_a, b.source AS source_b FROM newest a JOIN newest b ON a.source < b.source
), counted AS (
  SELECT source_a, source_b,
    (SELECT count(*) FROM listed WHERE source = source_a) AS ids_a,
    (SELECT count(*) FROM listed WHERE source = source_b) AS ids_b,
    (SELECT count(*) FROM listed x JOIN listed y USING (id) WHERE x.source = source_a AND y.source = source_b) AS in_both
  FROM pairs
)
SELECT *, ids_a - in_both AS only_a, ids_b - in_both AS only_b FROM counted
