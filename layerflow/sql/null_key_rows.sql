-- Rows without an id in the raw and curated layers.
SELECT 'raw_brewery_records' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
       count(DISTINCT CASE WHEN id IS NULL THEN row(name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street) END) AS distinct_null_records
FROM raw_brewery_records
UNION ALL
SELECT 'curated_breweries', count(*), count(*) FILTER (WHERE id IS NULL),
       count(DISTINCT CASE WHEN id IS NULL THEN row(name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street) END)
FROM curated_breweries
