-- Row count of every layer table.
SELECT 'brewery_source' AS table_name, count(*) AS row_count FROM brewery_source
UNION ALL SELECT 'raw_brewery_records', count(*) FROM raw_brewery_records
UNION ALL SELECT 'curated_breweries', count(*) FROM curated_breweries
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
