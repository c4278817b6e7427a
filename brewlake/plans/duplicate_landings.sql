-- Distinct full rows landed more than once, with their number of copies.
SELECT batch_id, page, pos, id, CAST(count(*) AS BIGINT) AS copies
FROM brewery_feed
GROUP BY id, name, brewery_type, address_1, address_2, address_3, city, state_province,
         postal_code, country, longitude, latitude, phone, website_url, state, street,
         updated_at, ingest_date, batch_id, page, pos, landed_at
HAVING count(*) > 1
