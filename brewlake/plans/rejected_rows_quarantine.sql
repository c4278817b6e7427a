-- Rows failing the required-field rule, with each failing field as '<field>:null' or '<field>:blank'.
SELECT *, list_filter([
    CASE WHEN id IS NULL THEN 'id:null' WHEN trim(id, ' ') = '' THEN 'id:blank' END,
    CASE WHEN name IS NULL THEN 'name:null' WHEN trim(name, ' ') = '' THEN 'name:blank' END,
    CASE WHEN city IS NULL THEN 'city:null' WHEN trim(city, ' ') = '' THEN 'city:blank' END,
    CASE WHEN state IS NULL THEN 'state:null' WHEN trim(state, ' ') = '' THEN 'state:blank' END,
    CASE WHEN country IS NULL THEN 'country:null' WHEN trim(country, ' ') = '' THEN 'country:blank' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM brewery_feed
WHERE NOT (id IS NOT NULL AND trim(id, ' ') <> ''
  AND name IS NOT NULL AND trim(name, ' ') <> ''
  AND city IS NOT NULL AND trim(city, ' ') <> ''
  AND state IS NOT NULL AND trim(state, ' ') <> ''
  AND country IS NOT NULL AND trim(country, ' ') <> '')
