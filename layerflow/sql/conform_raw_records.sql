-- Raw records cast to the curated contract.
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, state, street
FROM raw_brewery_records
