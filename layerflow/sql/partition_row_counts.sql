-- Curated rows per location and their share of the table.
SELECT country, state, city, count(*) AS rows, count(*) / (SELECT count(*) FROM curated_breweries)::DOUBLE AS share
FROM curated_breweries GROUP BY ALL
ORDER BY rows DESC, country ASC NULLS FIRST, state ASC NULLS FIRST, city ASC NULLS FIRST
