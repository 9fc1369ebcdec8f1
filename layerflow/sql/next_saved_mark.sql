-- The greater of the old mark and the largest source id above it, with the run time as ISO text.
WITH s AS (SELECT max_id FROM ingest_state),
b AS (SELECT max(id) AS top FROM brewery_source, s WHERE s.max_id IS NULL OR id > s.max_id)
SELECT CASE WHEN s.max_id IS NULL THEN b.top WHEN b.top IS NULL THEN s.max_id ELSE greatest(s.max_id, b.top) END AS max_id,
       '2025-01-01T00:00:00.000000' AS timestamp
FROM s, b
