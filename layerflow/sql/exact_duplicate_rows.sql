-- Raw rows repeated verbatim, with their number of copies.
SELECT file_name, id, count(*) AS copies
FROM raw_brewery_records
GROUP BY file_name, landed_at, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, country_code
HAVING count(*) > 1
