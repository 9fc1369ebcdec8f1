-- The group of every id at each month's end, looked up afresh for all months, then compared with the month before.
WITH months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at AT TIME ZONE 'UTC')), date_trunc('month', max(landed_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM raw_brewery_records
), members AS (
    SELECT month, id, brewery_type, country, state, city FROM (
        SELECT m.month, r.*, row_number() OVER (PARTITION BY m.month, r.id ORDER BY landed_at DESC, file_name DESC, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST) AS rn
        FROM months m JOIN raw_brewery_records r ON (r.landed_at AT TIME ZONE 'UTC') < m.month + INTERVAL 1 MONTH
        WHERE r.id IS NOT NULL
    ) WHERE rn = 1
), sides AS (
    SELECT month, id, brewery_type, country, state, city, 1 AS here, 0 AS earlier FROM members
    UNION ALL
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE), id, brewery_type, country, state, city, 0, 1 FROM members
    WHERE month < (SELECT max(month) FROM months)
), per_id AS (
    SELECT month, id, brewery_type, country, state, city, max(here) AS here, max(earlier) AS earlier FROM sides GROUP BY ALL
)
SELECT month, brewery_type, country, state, city, CAST(sum(here) AS BIGINT) AS brewery_count,
    count(*) FILTER (WHERE here > earlier) AS gained, count(*) FILTER (WHERE earlier > here) AS lost
FROM per_id GROUP BY ALL
