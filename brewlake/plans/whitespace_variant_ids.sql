-- Ids that differ only by outer white space or letter case.
WITH r AS (
  SELECT id, lower(regexp_replace(regexp_replace(id, '^[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[ \t\n\x{0B}\f\r\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '')) AS norm_id
  FROM brewery_feed WHERE id IS NOT NULL AND trim(id, ' ') <> ''
)
SELECT norm_id, list_sort(list(DISTINCT id)) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY norm_id HAVING count(DISTINCT id) >= 2
