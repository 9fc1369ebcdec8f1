-- Every source record with its page of 200 in ascending id order.
SELECT CAST(ceil(row_number() OVER (ORDER BY id) / 200.0) AS INTEGER) AS page, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street
FROM brewery_source
