-- Source records above the saved mark, paged by 50 in descending id order.
SELECT CAST(ceil(row_number() OVER (ORDER BY id DESC) / 50.0) AS INTEGER) AS page, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street
FROM brewery_source
WHERE (SELECT max_id FROM ingest_state) IS NULL OR id > (SELECT max_id FROM ingest_state)
