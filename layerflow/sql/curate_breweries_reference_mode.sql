-- Every raw row of an id that is not curated (null ids included), typed and stamped.
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, state, street, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_at
FROM raw_brewery_records r
WHERE NOT EXISTS (SELECT 1 FROM curated_breweries c WHERE c.id = r.id)
