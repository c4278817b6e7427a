-- Silver after every landing day, each compared with silver after the day before it.
WITH days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT ingest_date AS d FROM brewery_feed)),
valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), silver AS (
  SELECT d, id, brewery_type, state, country FROM days JOIN valid ON ingest_date <= d
  QUALIFY row_number() OVER (PARTITION BY d, id ORDER BY ingest_date DESC, updated_at DESC, landed_at DESC, batch_id DESC, page DESC, pos DESC) = 1
), pairs AS (
  SELECT s.d, {'t': s.brewery_type, 's': s.state, 'c': s.country} AS now, b.id IS NULL AS fresh,
         {'t': b.brewery_type, 's': b.state, 'c': b.country} AS old
  FROM silver s JOIN days ON s.d = days.d LEFT JOIN silver b ON b.d = days.p AND b.id = s.id
), sides AS (
  SELECT d, now AS g, 0 AS before, 1 AS after, fresh::INT AS n_new,
         (NOT fresh AND now.t IS DISTINCT FROM old.t AND now.s = old.s AND now.c = old.c)::INT AS retyped_in, 0 AS retyped_out,
         (NOT fresh AND (now.s <> old.s OR now.c <> old.c))::INT AS moved_in, 0 AS moved_out FROM pairs
  UNION ALL
  SELECT d, old, 1, 0, 0, 0, (now.t IS DISTINCT FROM old.t AND now.s = old.s AND now.c = old.c)::INT,
         0, (now.s <> old.s OR now.c <> old.c)::INT FROM pairs WHERE NOT fresh
)
SELECT d AS ingest_date, g.t AS brewery_type, g.s AS state, g.c AS country,
       sum(before)::BIGINT AS count_before, sum(after)::BIGINT AS count_after, sum(n_new)::BIGINT AS n_new,
       sum(retyped_in)::BIGINT AS retyped_in, sum(retyped_out)::BIGINT AS retyped_out,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out
FROM sides GROUP BY ALL
HAVING sum(n_new + retyped_in + retyped_out + moved_in + moved_out) > 0
