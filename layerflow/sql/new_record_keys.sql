-- Raw rows whose id is not among the non-null curated ids.
SELECT r.*
FROM raw_brewery_records r
WHERE NOT EXISTS (SELECT 1 FROM curated_breweries c WHERE c.id = r.id)
