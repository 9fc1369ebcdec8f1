-- Satisfied and violated rows per business-rule predicate of the configured suite.
WITH rv AS (
  SELECT r.rule_name, r.column_name, r.constraint_kind, r.argument, CASE r.column_name WHEN 'id' THEN CAST(c.id AS VARCHAR) WHEN 'name' THEN CAST(c.name AS VARCHAR) WHEN 'brewery_type' THEN CAST(c.brewery_type AS VARCHAR) WHEN 'address_1' THEN CAST(c.address_1 AS VARCHAR) WHEN 'address_2' THEN CAST(c.address_2 AS VARCHAR) WHEN 'address_3' THEN CAST(c.address_3 AS VARCHAR) WHEN 'city' THEN CAST(c.city AS VARCHAR) WHEN 'state_province' THEN CAST(c.state_province AS VARCHAR) WHEN 'postal_code' THEN CAST(c.postal_code AS VARCHAR) WHEN 'country' THEN CAST(c.country AS VARCHAR) WHEN 'longitude' THEN CAST(c.longitude AS VARCHAR) WHEN 'latitude' THEN CAST(c.latitude AS VARCHAR) WHEN 'phone' THEN CAST(c.phone AS VARCHAR) WHEN 'website_url' THEN CAST(c.website_url AS VARCHAR) WHEN 'state' THEN CAST(c.state AS VARCHAR) WHEN 'street' THEN CAST(c.street AS VARCHAR) WHEN 'ingestion_at' THEN CAST(c.ingestion_at AS VARCHAR) END AS v, coalesce(CASE r.rule_name WHEN 'latitude_in_range' THEN c.latitude BETWEEN -90 AND 90 WHEN 'longitude_in_range' THEN c.longitude BETWEEN -180 AND 180 WHEN 'known_brewery_type' THEN c.brewery_type IN ('micro','nano','regional','brewpub','large','planning','bar','contract','proprietor','closed','taproom','location') WHEN 'website_is_http' THEN c.website_url IS NULL OR c.website_url LIKE 'http%' END, false) AS sat
  FROM quality_rules r CROSS JOIN curated_breweries c
),
rc AS (SELECT *, CASE WHEN v IS NULL THEN NULL WHEN column_name IN ('longitude', 'latitude') THEN 'Fractional' WHEN regexp_matches(v, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional' WHEN regexp_matches(v, '^[-+]? ?[0-9]+$') THEN 'Integral' WHEN v IN ('true', 'false') THEN 'Boolean' ELSE 'String' END AS k FROM rv),
o AS (
  SELECT rule_name, count(*) FILTER (WHERE sat) AS satisfied, count(*) FILTER (WHERE NOT sat) AS violated
  FROM rc WHERE constraint_kind = 'satisfies' GROUP BY rule_name
)
SELECT r.rule_name, coalesce(satisfied, 0) AS satisfied, coalesce(violated, 0) AS violated,
       satisfied / nullif(satisfied + violated, 0)::DOUBLE AS metric,
       coalesce(satisfied / nullif(satisfied + violated, 0)::DOUBLE >= r.threshold, false) AS passed
FROM quality_rules r LEFT JOIN o ON o.rule_name = r.rule_name
WHERE r.constraint_kind = 'satisfies'
