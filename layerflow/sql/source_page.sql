-- The first page of 200 records in ascending id order.
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street FROM brewery_source ORDER BY id LIMIT 200
