-- The curated table after replacing every id whose latest raw version matches none of its rows.
-- An empty country, state or city is null, as partition folders keep it.
WITH stored AS (
  SELECT * REPLACE (nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city) FROM curated_breweries
),
latest AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, nullif(city, '') AS city, state_province, postal_code, nullif(country, '') AS country,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, nullif(state, '') AS state, street FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST, country_code ASC NULLS FIRST) AS rn
    FROM raw_brewery_records WHERE id IS NOT NULL
  ) WHERE rn = 1
),
repl AS (
  SELECT l.*, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_at
  FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM stored c WHERE c.id = l.id AND c.id IS NOT DISTINCT FROM l.id AND c.name IS NOT DISTINCT FROM l.name AND c.brewery_type IS NOT DISTINCT FROM l.brewery_type AND c.address_1 IS NOT DISTINCT FROM l.address_1 AND c.address_2 IS NOT DISTINCT FROM l.address_2 AND c.address_3 IS NOT DISTINCT FROM l.address_3 AND c.city IS NOT DISTINCT FROM l.city AND c.state_province IS NOT DISTINCT FROM l.state_province AND c.postal_code IS NOT DISTINCT FROM l.postal_code AND c.country IS NOT DISTINCT FROM l.country AND c.longitude IS NOT DISTINCT FROM l.longitude AND c.latitude IS NOT DISTINCT FROM l.latitude AND c.phone IS NOT DISTINCT FROM l.phone AND c.website_url IS NOT DISTINCT FROM l.website_url AND c.state IS NOT DISTINCT FROM l.state AND c.street IS NOT DISTINCT FROM l.street)
)
SELECT * FROM stored c WHERE c.id IS NULL OR c.id NOT IN (SELECT id FROM repl)
UNION ALL
SELECT * FROM repl
