-- Type, non-null and exact distinct counts per curated column.
SELECT 'id' AS column_name, 'string' AS data_type, count(id) AS non_null, count(DISTINCT id) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'name' AS column_name, 'string' AS data_type, count(name) AS non_null, count(DISTINCT name) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'brewery_type' AS column_name, 'string' AS data_type, count(brewery_type) AS non_null, count(DISTINCT brewery_type) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'address_1' AS column_name, 'string' AS data_type, count(address_1) AS non_null, count(DISTINCT address_1) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'address_2' AS column_name, 'string' AS data_type, count(address_2) AS non_null, count(DISTINCT address_2) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'address_3' AS column_name, 'string' AS data_type, count(address_3) AS non_null, count(DISTINCT address_3) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'city' AS column_name, 'string' AS data_type, count(city) AS non_null, count(DISTINCT city) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'state_province' AS column_name, 'string' AS data_type, count(state_province) AS non_null, count(DISTINCT state_province) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'postal_code' AS column_name, 'string' AS data_type, count(postal_code) AS non_null, count(DISTINCT postal_code) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'country' AS column_name, 'string' AS data_type, count(country) AS non_null, count(DISTINCT country) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'longitude' AS column_name, 'double' AS data_type, count(longitude) AS non_null, count(DISTINCT longitude) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'latitude' AS column_name, 'double' AS data_type, count(latitude) AS non_null, count(DISTINCT latitude) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'phone' AS column_name, 'string' AS data_type, count(phone) AS non_null, count(DISTINCT phone) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'website_url' AS column_name, 'string' AS data_type, count(website_url) AS non_null, count(DISTINCT website_url) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'state' AS column_name, 'string' AS data_type, count(state) AS non_null, count(DISTINCT state) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'street' AS column_name, 'string' AS data_type, count(street) AS non_null, count(DISTINCT street) AS distinct_values, count(*) AS row_count FROM curated_breweries
UNION ALL SELECT 'ingestion_at' AS column_name, 'timestamp' AS data_type, count(ingestion_at) AS non_null, count(DISTINCT ingestion_at) AS distinct_values, count(*) AS row_count FROM curated_breweries
