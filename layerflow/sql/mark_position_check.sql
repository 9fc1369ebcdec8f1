-- The saved mark against the landed ids.
WITH s AS (SELECT max_id FROM ingest_state)
SELECT s.max_id AS saved_mark,
       (SELECT max(id) FROM raw_brewery_records) AS max_landed_id,
       (SELECT count(DISTINCT id) FROM raw_brewery_records r WHERE r.id IS NOT NULL AND (s.max_id IS NULL OR r.id > s.max_id)) AS ids_above_mark,
       (SELECT count(DISTINCT id) FROM raw_brewery_records r WHERE r.id IS NOT NULL AND (s.max_id IS NULL OR r.id > s.max_id)) > 0 AS behind
FROM s
