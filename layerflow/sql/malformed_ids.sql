-- Raw rows whose id is not lower-case UUID text.
SELECT file_name, landed_at, id FROM raw_brewery_records
WHERE id IS NOT NULL AND NOT regexp_matches(id, '^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$')
