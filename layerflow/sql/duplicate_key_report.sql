-- Curated ids stored in two or more rows.
SELECT id, count(*) AS rows,
       count(DISTINCT row(id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
                          country, longitude, latitude, phone, website_url, state, street)) AS versions,
       min(ingestion_at) AS first_ingestion_at, max(ingestion_at) AS last_ingestion_at
FROM curated_breweries WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
