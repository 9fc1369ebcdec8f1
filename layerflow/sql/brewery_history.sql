-- Every version of every brewery: a landing whose fields differ from the one before starts a new version.
WITH landings AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude, CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude, phone, website_url, state, street, landed_at
  FROM raw_brewery_records WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, landed_at ORDER BY file_name DESC, name NULLS FIRST, brewery_type NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST, address_3 NULLS FIRST, city NULLS FIRST, state_province NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST, state NULLS FIRST, street NULLS FIRST, country_code NULLS FIRST) = 1
),
compared AS (
  SELECT *, row(name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street)::VARCHAR AS fields, lag(row(name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street)::VARCHAR) OVER (PARTITION BY id ORDER BY landed_at) AS before FROM landings
)
SELECT id, row_number() OVER w AS version, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM compared WHERE fields IS DISTINCT FROM before
WINDOW w AS (PARTITION BY id ORDER BY landed_at)
