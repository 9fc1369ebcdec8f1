-- An existing curated table is returned unchanged.
SELECT * FROM curated_breweries
