-- Curated ids the directory no longer lists.
SELECT id, count(*) AS curated_rows FROM curated_breweries c
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brewery_source s WHERE s.id = c.id)
GROUP BY id
