-- An id is stored by the run of the month in which it first landed, with its latest row of that month.
WITH months AS (
    SELECT *, date_trunc('month', timezone('UTC', landed_at)) AS landed_month FROM raw_brewery_records WHERE id IS NOT NULL
), firsts AS (
    SELECT *, min(landed_month) OVER (PARTITION BY id) AS first_month FROM months
), picked AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY landed_at DESC, file_name DESC,
            name NULLS FIRST, brewery_type NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST, address_3 NULLS FIRST,
            city NULLS FIRST, state_province NULLS FIRST, postal_code NULLS FIRST, country NULLS FIRST, longitude NULLS FIRST,
            latitude NULLS FIRST, phone NULLS FIRST, website_url NULLS FIRST, state NULLS FIRST, street NULLS FIRST, country_code NULLS FIRST
    ) AS pick
    FROM firsts WHERE landed_month = first_month
)
SELECT id, name, brewery_type, address_1, address_2, address_3, nullif(city, '') AS city, state_province, postal_code,
    nullif(country, '') AS country,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
    phone, website_url, nullif(state, '') AS state, street,
    timezone('UTC', first_month + INTERVAL 1 MONTH) AS ingestion_at, country_code
FROM picked WHERE pick = 1
