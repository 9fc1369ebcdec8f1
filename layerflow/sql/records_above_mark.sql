-- Raw rows whose id sorts strictly above the saved mark.
SELECT r.* FROM raw_brewery_records r
WHERE (SELECT max_id FROM ingest_state) IS NULL OR r.id > (SELECT max_id FROM ingest_state)
