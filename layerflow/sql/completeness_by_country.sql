-- Completeness of the required columns per country.
WITH g AS (
  SELECT country, count(*) AS rows, count(id) AS id, count(name) AS name, count(brewery_type) AS brewery_type,
         count(city) AS city, count(country) AS country_nn, count(state) AS state, count(postal_code) AS postal_code
  FROM curated_breweries GROUP BY country
),
u AS (
  SELECT country, rows, 'id' AS column_name, id AS non_null FROM g
  UNION ALL SELECT country, rows, 'name', name FROM g
  UNION ALL SELECT country, rows, 'brewery_type', brewery_type FROM g
  UNION ALL SELECT country, rows, 'city', city FROM g
  UNION ALL SELECT country, rows, 'country', country_nn FROM g
  UNION ALL SELECT country, rows, 'state', state FROM g
  UNION ALL SELECT country, rows, 'postal_code', postal_code FROM g
)
SELECT country, column_name, rows, non_null, non_null / rows::DOUBLE AS metric FROM u
