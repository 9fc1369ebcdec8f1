-- The first landed raw record that equals each curated row on all 16 fields.
WITH raw AS (
    SELECT * REPLACE (CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
        CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude) FROM raw_brewery_records
), curated AS (SELECT row_number() OVER () AS row_no, * FROM curated_breweries)
SELECT any_value(c.id) AS id, any_value(c.ingestion_at) AS ingestion_at,
    arg_min(r.file_name, struct_pack(l := r.landed_at, f := r.file_name)) AS file_name,
    min(r.landed_at) AS landed_at
FROM curated c LEFT JOIN raw r
    ON r.id IS NOT DISTINCT FROM c.id AND r.name IS NOT DISTINCT FROM c.name AND r.brewery_type IS NOT DISTINCT FROM c.brewery_type AND r.address_1 IS NOT DISTINCT FROM c.address_1 AND r.address_2 IS NOT DISTINCT FROM c.address_2 AND r.address_3 IS NOT DISTINCT FROM c.address_3 AND r.city IS NOT DISTINCT FROM c.city AND r.state_province IS NOT DISTINCT FROM c.state_province AND r.postal_code IS NOT DISTINCT FROM c.postal_code AND r.country IS NOT DISTINCT FROM c.country AND r.longitude IS NOT DISTINCT FROM c.longitude AND r.latitude IS NOT DISTINCT FROM c.latitude AND r.phone IS NOT DISTINCT FROM c.phone AND r.website_url IS NOT DISTINCT FROM c.website_url AND r.state IS NOT DISTINCT FROM c.state AND r.street IS NOT DISTINCT FROM c.street
GROUP BY c.row_no
