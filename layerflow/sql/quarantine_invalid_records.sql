-- Raw rows breaking a row-level Error rule, with the broken rules in suite order.
WITH x AS (SELECT row_number() OVER () AS rid, * FROM raw_brewery_records),
rules AS (SELECT row_number() OVER () AS pos, * FROM quality_rules),
v AS (
  SELECT x.rid, r.pos, r.rule_name, r.constraint_kind, r.argument, CASE r.column_name WHEN 'file_name' THEN CAST(x.file_name AS VARCHAR) WHEN 'landed_at' THEN CAST(x.landed_at AS VARCHAR) WHEN 'id' THEN CAST(x.id AS VARCHAR) WHEN 'name' THEN CAST(x.name AS VARCHAR) WHEN 'brewery_type' THEN CAST(x.brewery_type AS VARCHAR) WHEN 'address_1' THEN CAST(x.address_1 AS VARCHAR) WHEN 'address_2' THEN CAST(x.address_2 AS VARCHAR) WHEN 'address_3' THEN CAST(x.address_3 AS VARCHAR) WHEN 'city' THEN CAST(x.city AS VARCHAR) WHEN 'state_province' THEN CAST(x.state_province AS VARCHAR) WHEN 'postal_code' THEN CAST(x.postal_code AS VARCHAR) WHEN 'country' THEN CAST(x.country AS VARCHAR) WHEN 'longitude' THEN CAST(x.longitude AS VARCHAR) WHEN 'latitude' THEN CAST(x.latitude AS VARCHAR) WHEN 'phone' THEN CAST(x.phone AS VARCHAR) WHEN 'website_url' THEN CAST(x.website_url AS VARCHAR) WHEN 'state' THEN CAST(x.state AS VARCHAR) WHEN 'street' THEN CAST(x.street AS VARCHAR) WHEN 'country_code' THEN CAST(x.country_code AS VARCHAR) END AS v
  FROM x CROSS JOIN rules r
  WHERE r.level = 'Error' AND r.constraint_kind IN ('complete', 'data_type')
),
b AS (
  SELECT rid, pos, rule_name FROM v
  WHERE (constraint_kind = 'complete' AND v IS NULL)
     OR (constraint_kind = 'data_type' AND v IS NOT NULL AND
         (CASE WHEN regexp_matches(v, '^[-+]? ?[0-9]*[.][0-9]+([eE][-+]?[0-9]+)?$') THEN 'Fractional'
               WHEN regexp_matches(v, '^[-+]? ?[0-9]+$') THEN 'Integral'
               WHEN v IN ('true', 'false') THEN 'Boolean' ELSE 'String' END) <> argument)
),
g AS (SELECT rid, list(rule_name ORDER BY pos) AS reasons FROM b GROUP BY rid)
SELECT x.file_name, x.landed_at, x.id, g.reasons FROM g JOIN x ON x.rid = g.rid
