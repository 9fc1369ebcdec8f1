-- A first run: every source record in ascending pages of 200, named by the run clock plus the page.
WITH p AS (SELECT *, CAST(ceil(row_number() OVER (ORDER BY id) / 200.0) AS INTEGER) AS page FROM brewery_source)
SELECT strftime(TIMESTAMP '2025-01-01 00:00:00' + to_microseconds(page - 1), '%Y_%m_%d_%H_%M_%S_%f') || '.json' AS file_name,
       page, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street
FROM p
