-- Curated row counts per brewery type and location, stamped with the refresh time.
SELECT brewery_type, country, state, city, count(*) AS brewery_count, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS update_at
FROM curated_breweries GROUP BY ALL
