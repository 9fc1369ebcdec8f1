-- Columns of the curated table that differ from the contract.
WITH actual AS (
  SELECT column_name,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE curated_breweries)
),
j AS (
  SELECT coalesce(e.column_name, a.column_name) AS column_name, e.data_type AS expected_type, a.actual_type
  FROM schema_contract e FULL OUTER JOIN actual a ON e.column_name = a.column_name
)
SELECT column_name,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected' ELSE 'wrong_type' END AS issue,
       expected_type, actual_type
FROM j WHERE expected_type IS DISTINCT FROM actual_type
