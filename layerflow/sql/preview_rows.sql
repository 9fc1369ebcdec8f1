-- The first ten curated rows in a repeatable order.
SELECT * FROM curated_breweries
ORDER BY id ASC NULLS LAST, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST,
         address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST,
         postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST,
         phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST,
         ingestion_at ASC NULLS FIRST
LIMIT 10
