-- Source records at or below the mark never landed nor curated.
SELECT id, country, state, city FROM brewery_source s
WHERE s.id <= (SELECT max_id FROM ingest_state)
  AND NOT EXISTS (SELECT 1 FROM raw_brewery_records r WHERE r.id = s.id)
  AND NOT EXISTS (SELECT 1 FROM curated_breweries c WHERE c.id = s.id)
