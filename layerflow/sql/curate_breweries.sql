-- Latest version of every raw id not yet curated, typed and stamped.
WITH latest AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, state, street FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST, country_code ASC NULLS FIRST) AS rn
    FROM raw_brewery_records WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT l.*, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_at
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM curated_breweries c WHERE c.id = l.id)
