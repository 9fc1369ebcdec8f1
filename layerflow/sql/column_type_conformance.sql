-- Value classes of every text and number column of the curated table.
WITH u AS (
SELECT 'id' AS column_name, CASE WHEN id IS NULL THEN NULL WHEN regexp_matches(id, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(id, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN id IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'name' AS column_name, CASE WHEN name IS NULL THEN NULL WHEN regexp_matches(name, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(name, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN name IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'brewery_type' AS column_name, CASE WHEN brewery_type IS NULL THEN NULL WHEN regexp_matches(brewery_type, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(brewery_type, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN brewery_type IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'address_1' AS column_name, CASE WHEN address_1 IS NULL THEN NULL WHEN regexp_matches(address_1, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(address_1, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN address_1 IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'address_2' AS column_name, CASE WHEN address_2 IS NULL THEN NULL WHEN regexp_matches(address_2, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(address_2, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN address_2 IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'address_3' AS column_name, CASE WHEN address_3 IS NULL THEN NULL WHEN regexp_matches(address_3, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(address_3, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN address_3 IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'city' AS column_name, CASE WHEN city IS NULL THEN NULL WHEN regexp_matches(city, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(city, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN city IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'state_province' AS column_name, CASE WHEN state_province IS NULL THEN NULL WHEN regexp_matches(state_province, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(state_province, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN state_province IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'postal_code' AS column_name, CASE WHEN postal_code IS NULL THEN NULL WHEN regexp_matches(postal_code, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(postal_code, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN postal_code IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'country' AS column_name, CASE WHEN country IS NULL THEN NULL WHEN regexp_matches(country, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(country, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN country IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'longitude' AS column_name, CASE WHEN longitude IS NULL THEN NULL ELSE 'Fractional' END AS k FROM curated_breweries
UNION ALL SELECT 'latitude' AS column_name, CASE WHEN latitude IS NULL THEN NULL ELSE 'Fractional' END AS k FROM curated_breweries
UNION ALL SELECT 'phone' AS column_name, CASE WHEN phone IS NULL THEN NULL WHEN regexp_matches(phone, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(phone, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN phone IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'website_url' AS column_name, CASE WHEN website_url IS NULL THEN NULL WHEN regexp_matches(website_url, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(website_url, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN website_url IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'state' AS column_name, CASE WHEN state IS NULL THEN NULL WHEN regexp_matches(state, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(state, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN state IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
UNION ALL SELECT 'street' AS column_name, CASE WHEN street IS NULL THEN NULL WHEN regexp_matches(street, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(street, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN street IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM curated_breweries
)
SELECT column_name, count(*) FILTER (WHERE k = 'Fractional') AS fractional, count(*) FILTER (WHERE k = 'Integral') AS integral,
       count(*) FILTER (WHERE k = 'Boolean') AS boolean, count(*) FILTER (WHERE k = 'String') AS string, count(k) AS non_null
FROM u GROUP BY column_name
