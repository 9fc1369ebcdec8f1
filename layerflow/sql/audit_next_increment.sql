-- Every constraint recomputed over the stored table, over the latest version of each unseen id, and over both.
WITH latest AS (
  SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country,
       CASE WHEN regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS latitude,
       phone, website_url, state, street FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST, country_code ASC NULLS FIRST) AS rn
    FROM raw_brewery_records WHERE id IS NOT NULL
  ) WHERE rn = 1
), increment AS (
    SELECT l.*, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS ingestion_at FROM latest l
    WHERE NOT EXISTS (SELECT 1 FROM curated_breweries c WHERE c.id = l.id)
),
so_far AS (
    SELECT 'before' AS scope, * FROM curated_breweries UNION ALL BY NAME SELECT 'new' AS scope, * FROM increment
    UNION ALL BY NAME SELECT 'after' AS scope, * FROM curated_breweries UNION ALL BY NAME SELECT 'after' AS scope, * FROM increment
),
long AS (
    SELECT s.scope, q.rule_name, q.level, q.threshold, q.constraint_kind, q.column_name, q.argument,
        CASE q.column_name WHEN 'id' THEN id WHEN 'name' THEN name WHEN 'brewery_type' THEN brewery_type WHEN 'city' THEN city
            WHEN 'country' THEN country WHEN 'state' THEN state WHEN 'postal_code' THEN postal_code
            WHEN 'longitude' THEN CAST(longitude AS VARCHAR) WHEN 'latitude' THEN CAST(latitude AS VARCHAR) END AS v,
        coalesce(CASE q.rule_name
            WHEN 'latitude_in_range' THEN latitude BETWEEN -90 AND 90
            WHEN 'longitude_in_range' THEN longitude BETWEEN -180 AND 180
            WHEN 'known_brewery_type' THEN brewery_type IN ('micro','nano','regional','brewpub','large','planning','bar','contract','proprietor','closed','taproom','location')
            WHEN 'website_is_http' THEN website_url IS NULL OR website_url LIKE 'http%' END, false) AS satisfied
    FROM so_far s, quality_rules q WHERE q.constraint_kind <> 'unique'
), metrics AS (
    SELECT scope, rule_name, level, threshold,
        CASE any_value(constraint_kind)
            WHEN 'complete' THEN count(v) / count(*)::DOUBLE
            WHEN 'satisfies' THEN count(*) FILTER (WHERE satisfied) / count(*)::DOUBLE
            ELSE count(*) FILTER (WHERE argument = CASE
                WHEN column_name IN ('longitude', 'latitude') OR regexp_matches(v, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional'
                WHEN regexp_matches(v, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN v IN ('true', 'false') THEN 'Boolean' ELSE 'String' END
                AND v IS NOT NULL) / nullif(count(v), 0)::DOUBLE
        END AS metric
    FROM long GROUP BY scope, rule_name, level, threshold
    UNION ALL
    SELECT k.scope, q.rule_name, q.level, q.threshold, count(*) FILTER (WHERE n = 1) / nullif(sum(n), 0)::DOUBLE
    FROM (SELECT scope, id, count(id) AS n FROM so_far GROUP BY scope, id) k, quality_rules q
    WHERE q.constraint_kind = 'unique' GROUP BY ALL
)
SELECT q.rule_name, q.level, b.metric AS metric_before, n.metric AS metric_new, a.metric AS metric_after,
    coalesce(a.metric >= q.threshold, false) AS passed
FROM quality_rules q
LEFT JOIN metrics b ON b.rule_name = q.rule_name AND b.scope = 'before'
LEFT JOIN metrics n ON n.rule_name = q.rule_name AND n.scope = 'new'
LEFT JOIN metrics a ON a.rule_name = q.rule_name AND a.scope = 'after'
