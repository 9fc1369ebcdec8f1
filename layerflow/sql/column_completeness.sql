-- Share of non-null values in every curated column.
WITH u AS (
SELECT 'id' AS column_name, count(id) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'name' AS column_name, count(name) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'brewery_type' AS column_name, count(brewery_type) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'address_1' AS column_name, count(address_1) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'address_2' AS column_name, count(address_2) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'address_3' AS column_name, count(address_3) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'city' AS column_name, count(city) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'state_province' AS column_name, count(state_province) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'postal_code' AS column_name, count(postal_code) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'country' AS column_name, count(country) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'longitude' AS column_name, count(longitude) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'latitude' AS column_name, count(latitude) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'phone' AS column_name, count(phone) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'website_url' AS column_name, count(website_url) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'state' AS column_name, count(state) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'street' AS column_name, count(street) AS non_null, count(*) AS total FROM curated_breweries
UNION ALL SELECT 'ingestion_at' AS column_name, count(ingestion_at) AS non_null, count(*) AS total FROM curated_breweries
)
SELECT column_name, non_null, total, CASE WHEN total = 0 THEN NULL ELSE non_null / total::DOUBLE END AS metric FROM u
