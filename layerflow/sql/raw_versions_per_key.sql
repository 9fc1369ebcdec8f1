-- Per raw id: landings, files, distinct versions of the 15 other fields, first and last landing.
SELECT id, count(*) AS landings, count(DISTINCT file_name) AS files,
       count(DISTINCT row(name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
                          country, longitude, latitude, phone, website_url, state, street)) AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM raw_brewery_records WHERE id IS NOT NULL GROUP BY id
