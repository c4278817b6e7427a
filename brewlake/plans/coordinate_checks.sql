-- Silver breweries with missing, zero, impossible, swapped or far coordinates.
WITH valid AS (
  SELECT * FROM brewery_feed
  WHERE id IS NOT NULL AND trim(id, ' ') <> '' AND name IS NOT NULL AND trim(name, ' ') <> ''
    AND city IS NOT NULL AND trim(city, ' ') <> '' AND state IS NOT NULL AND trim(state, ' ') <> ''
    AND country IS NOT NULL AND trim(country, ' ') <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, updated_at DESC,
                               landed_at DESC, batch_id DESC, page DESC, pos DESC) AS rn
  FROM valid
), silver AS (SELECT * EXCLUDE (rn), country || '_' || state AS location_partition FROM ranked WHERE rn = 1), usable AS (
  SELECT * FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), ref AS (
  SELECT country, state, quantile_disc(latitude, 0.5) AS rlat, quantile_disc(longitude, 0.5) AS rlon FROM usable GROUP BY ALL
), j AS (
  SELECT s.id, s.country, s.state, s.latitude, s.longitude, r.rlat, r.rlon FROM silver s LEFT JOIN ref r USING (country, state)
), c AS (
  SELECT *, (abs(latitude - rlat) > 5 OR abs(longitude - rlon) > 5) AS far FROM j
)
SELECT id, country, state, latitude, longitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
       WHEN latitude = 0 AND longitude = 0 THEN 'zero'
       WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
       WHEN far AND abs(latitude - rlon) <= 5 AND abs(longitude - rlat) <= 5 THEN 'swapped'
       WHEN far THEN 'far' END AS issue
FROM c WHERE issue IS NOT NULL
