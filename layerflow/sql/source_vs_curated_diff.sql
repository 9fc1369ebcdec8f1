-- New, updated, deleted and unchanged ids between the directory and the curated table.
WITH s AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
         CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude, CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude, phone, website_url, state, street
  FROM brewery_source
),
c AS (SELECT * FROM curated_breweries WHERE id IS NOT NULL),
ids AS (
  SELECT coalesce(si.id, ci.id) AS id, si.id IS NOT NULL AS in_src, ci.id IS NOT NULL AS in_cur
  FROM (SELECT DISTINCT id FROM s) si FULL OUTER JOIN (SELECT DISTINCT id FROM c) ci ON si.id = ci.id
),
same AS (SELECT DISTINCT s.id FROM s JOIN c ON c.id = s.id WHERE c.id IS NOT DISTINCT FROM s.id AND c.name IS NOT DISTINCT FROM s.name AND c.brewery_type IS NOT DISTINCT FROM s.brewery_type AND c.address_1 IS NOT DISTINCT FROM s.address_1 AND c.address_2 IS NOT DISTINCT FROM s.address_2 AND c.address_3 IS NOT DISTINCT FROM s.address_3 AND c.city IS NOT DISTINCT FROM s.city AND c.state_province IS NOT DISTINCT FROM s.state_province AND c.postal_code IS NOT DISTINCT FROM s.postal_code AND c.country IS NOT DISTINCT FROM s.country AND c.longitude IS NOT DISTINCT FROM s.longitude AND c.latitude IS NOT DISTINCT FROM s.latitude AND c.phone IS NOT DISTINCT FROM s.phone AND c.website_url IS NOT DISTINCT FROM s.website_url AND c.state IS NOT DISTINCT FROM s.state AND c.street IS NOT DISTINCT FROM s.street),
st AS (
  SELECT CASE WHEN NOT in_cur THEN 'new' WHEN NOT in_src THEN 'deleted'
              WHEN ids.id IN (SELECT id FROM same) THEN 'unchanged' ELSE 'updated' END AS status
  FROM ids
)
SELECT v.status, CAST(count(st.status) AS BIGINT) AS ids
FROM (VALUES ('new'), ('updated'), ('deleted'), ('unchanged')) v(status) LEFT JOIN st ON st.status = v.status
GROUP BY v.status
