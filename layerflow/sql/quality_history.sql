-- Every constraint recomputed from scratch over the rows that each run and those before it had written.
WITH runs AS (SELECT DISTINCT ingestion_at AS run_at FROM curated_breweries),
so_far AS (SELECT r.run_at, c.* FROM runs r JOIN curated_breweries c ON c.ingestion_at <= r.run_at),
long AS (
    SELECT s.run_at, q.rule_name, q.level, q.threshold, q.constraint_kind, q.column_name, q.argument,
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
    SELECT run_at, rule_name, level, threshold,
        CASE any_value(constraint_kind)
            WHEN 'complete' THEN count(v) / count(*)::DOUBLE
            WHEN 'satisfies' THEN count(*) FILTER (WHERE satisfied) / count(*)::DOUBLE
            ELSE count(*) FILTER (WHERE argument = CASE
                WHEN column_name IN ('longitude', 'latitude') OR regexp_matches(v, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional'
                WHEN regexp_matches(v, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN v IN ('true', 'false') THEN 'Boolean' ELSE 'String' END
                AND v IS NOT NULL) / nullif(count(v), 0)::DOUBLE
        END AS metric
    FROM long GROUP BY run_at, rule_name, level, threshold
    UNION ALL
    SELECT k.run_at, q.rule_name, q.level, q.threshold, count(*) FILTER (WHERE n = 1) / nullif(sum(n), 0)::DOUBLE
    FROM (SELECT run_at, id, count(id) AS n FROM so_far GROUP BY run_at, id) k, quality_rules q
    WHERE q.constraint_kind = 'unique' GROUP BY ALL
)
SELECT run_at, rule_name, level, metric, coalesce(metric >= threshold, false) AS passed FROM metrics
