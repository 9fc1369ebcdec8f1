-- Landed records read back: the 16 text fields of every raw row.
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street FROM raw_brewery_records
