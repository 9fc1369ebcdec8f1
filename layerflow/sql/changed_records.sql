-- Latest raw version per id against the newest curated row of that id.
WITH latest AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, state, street FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST, country_code ASC NULLS FIRST) AS rn
    FROM raw_brewery_records WHERE id IS NOT NULL
  ) WHERE rn = 1
),
ref AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_at DESC, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST) AS rn
    FROM curated_breweries WHERE id IS NOT NULL
  ) WHERE rn = 1
),
labelled AS (
  SELECT l.id,
         CASE WHEN c.id IS NULL THEN 'new' ELSE 'updated' END AS change,
         CASE WHEN c.id IS NULL THEN []::VARCHAR[]
              ELSE list_filter([CASE WHEN l.name IS DISTINCT FROM c.name THEN 'name' END, CASE WHEN l.brewery_type IS DISTINCT FROM c.brewery_type THEN 'brewery_type' END, CASE WHEN l.address_1 IS DISTINCT FROM c.address_1 THEN 'address_1' END, CASE WHEN l.address_2 IS DISTINCT FROM c.address_2 THEN 'address_2' END, CASE WHEN l.address_3 IS DISTINCT FROM c.address_3 THEN 'address_3' END, CASE WHEN l.city IS DISTINCT FROM c.city THEN 'city' END, CASE WHEN l.state_province IS DISTINCT FROM c.state_province THEN 'state_province' END, CASE WHEN l.postal_code IS DISTINCT FROM c.postal_code THEN 'postal_code' END, CASE WHEN l.country IS DISTINCT FROM c.country THEN 'country' END, CASE WHEN l.longitude IS DISTINCT FROM c.longitude THEN 'longitude' END, CASE WHEN l.latitude IS DISTINCT FROM c.latitude THEN 'latitude' END, CASE WHEN l.phone IS DISTINCT FROM c.phone THEN 'phone' END, CASE WHEN l.website_url IS DISTINCT FROM c.website_url THEN 'website_url' END, CASE WHEN l.state IS DISTINCT FROM c.state THEN 'state' END, CASE WHEN l.street IS DISTINCT FROM c.street THEN 'street' END], lambda x: x IS NOT NULL) END AS changed_fields
  FROM latest l LEFT JOIN ref c ON l.id = c.id
)
SELECT * FROM labelled WHERE change = 'new' OR len(changed_fields) > 0
