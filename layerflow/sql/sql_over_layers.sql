-- Per country: raw rows, distinct raw ids, curated rows and summary groups.
WITH r AS (SELECT country, count(*) AS raw_rows, count(DISTINCT id) AS raw_ids FROM raw_brewery_records GROUP BY country),
     c AS (SELECT country, count(*) AS curated_rows FROM curated_breweries GROUP BY country),
     s AS (SELECT country, count(*) AS summary_groups
           FROM (SELECT DISTINCT brewery_type, country, state, city FROM curated_breweries) GROUP BY country)
SELECT coalesce(r.country, c.country, s.country) AS country,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(raw_ids, 0) AS raw_ids,
       coalesce(curated_rows, 0) AS curated_rows, coalesce(summary_groups, 0) AS summary_groups
FROM r FULL OUTER JOIN c ON r.country IS NOT DISTINCT FROM c.country
       FULL OUTER JOIN s ON coalesce(r.country, c.country) IS NOT DISTINCT FROM s.country
