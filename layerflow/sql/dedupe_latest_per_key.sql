-- The latest landed raw row of every non-null id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST, country_code ASC NULLS FIRST) AS rn
  FROM raw_brewery_records WHERE id IS NOT NULL
) WHERE rn = 1
