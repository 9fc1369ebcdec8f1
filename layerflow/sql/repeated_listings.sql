-- All pairs of listings that agree, followed from every listing as far as they lead.
WITH RECURSIVE plain AS (
    SELECT id, nullif(lower(replace(country, ' ', '')), '') AS country, nullif(lower(replace(state, ' ', '')), '') AS state,
        nullif(lower(replace(city, ' ', '')), '') AS city, nullif(lower(replace(name, ' ', '')), '') AS name,
        nullif(lower(replace(address_1, ' ', '')), '') AS address_1, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
    FROM brewery_source
), pairs AS (
    SELECT a.id AS a, b.id AS b FROM plain a JOIN plain b
    ON a.country = b.country AND a.state = b.state AND a.city = b.city AND a.id <> b.id
    WHERE a.name = b.name OR a.phone = b.phone OR a.address_1 = b.address_1
), reached AS (
    SELECT a AS id, a AS other FROM pairs
    UNION
    SELECT r.id, p.b FROM reached r JOIN pairs p ON p.a = r.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
