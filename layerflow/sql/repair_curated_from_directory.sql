-- One row per listed record; an equal stored row lends its first ingestion time.  Empty location text counts as null.
WITH listed AS (
    SELECT id, name, brewery_type, address_1, address_2, address_3, nullif(city, '') AS city, state_province, postal_code,
        nullif(country, '') AS country,
        CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
        CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
        phone, website_url, nullif(state, '') AS state, street
    FROM brewery_source
), stored AS (
    SELECT * REPLACE (nullif(city, '') AS city, nullif(country, '') AS country, nullif(state, '') AS state) FROM curated_breweries
)
SELECT l.*, coalesce((
    SELECT min(s.ingestion_at) FROM stored s
    WHERE s.id = l.id AND s.name IS NOT DISTINCT FROM l.name AND s.brewery_type IS NOT DISTINCT FROM l.brewery_type
        AND s.address_1 IS NOT DISTINCT FROM l.address_1 AND s.address_2 IS NOT DISTINCT FROM l.address_2
        AND s.address_3 IS NOT DISTINCT FROM l.address_3 AND s.city IS NOT DISTINCT FROM l.city
        AND s.state_province IS NOT DISTINCT FROM l.state_province AND s.postal_code IS NOT DISTINCT FROM l.postal_code
        AND s.country IS NOT DISTINCT FROM l.country AND s.longitude IS NOT DISTINCT FROM l.longitude
        AND s.latitude IS NOT DISTINCT FROM l.latitude AND s.phone IS NOT DISTINCT FROM l.phone
        AND s.website_url IS NOT DISTINCT FROM l.website_url AND s.state IS NOT DISTINCT FROM l.state
        AND s.street IS NOT DISTINCT FROM l.street
), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS ingestion_at
FROM listed l
