-- Rows per location partition; empty text reads back as null; one file each below a million rows.
SELECT nullif(country, '') AS country, nullif(state, '') AS state, nullif(city, '') AS city,
       count(*) AS rows, CAST(ceil(count(*) / 1000000.0) AS BIGINT) AS files
FROM curated_breweries
GROUP BY ALL
