-- One landing run from the saved mark: ascending pages of 200 without a mark,
-- otherwise ids above it in descending pages of 50; page files are named by
-- the run clock (2025-01-01 UTC) plus one microsecond per page.
WITH m AS (SELECT (SELECT max_id FROM ingest_state) AS mark),
q AS (
  SELECT b.*, m.mark IS NULL AS full_load,
         CASE WHEN m.mark IS NULL THEN row_number() OVER (ORDER BY b.id) ELSE row_number() OVER (ORDER BY b.id DESC) END AS rk
  FROM brewery_source b, m WHERE m.mark IS NULL OR b.id > m.mark
),
p AS (SELECT *, CAST(ceil(rk / CASE WHEN full_load THEN 200.0 ELSE 50.0 END) AS INTEGER) AS page FROM q)
SELECT strftime(TIMESTAMP '2025-01-01 00:00:00' + to_microseconds(page - 1), '%Y_%m_%d_%H_%M_%S_%f') || '.json' AS file_name,
       page, id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street
FROM p
