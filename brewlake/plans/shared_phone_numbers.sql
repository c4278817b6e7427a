-- Phone numbers (digits only) shared by more than one silver brewery.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC,
                               landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
  FROM valid
), silver AS (SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1), p AS (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM silver WHERE phone IS NOT NULL)
SELECT phone, CAST(count(*) AS BIGINT) AS n_ids, list_sort(list(id)) AS ids FROM p WHERE phone <> '' GROUP BY phone HAVING count(*) >= 2
