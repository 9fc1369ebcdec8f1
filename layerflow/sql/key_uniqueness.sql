-- Keys occurring once over rows with a non-null key.
WITH k AS (SELECT id, count(*) AS n FROM curated_breweries WHERE id IS NOT NULL GROUP BY id)
SELECT 'id' AS column_name, coalesce(sum(n), 0)::BIGINT AS non_null_rows,
       count(*) FILTER (WHERE n = 1) AS single_keys,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n = 1)) / sum(n)::DOUBLE END AS metric,
       coalesce((count(*) FILTER (WHERE n = 1)) = sum(n), false) AS passed
FROM k
