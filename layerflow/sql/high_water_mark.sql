-- The largest landed id and the landed row count.
SELECT max(id) AS max_id, count(*) AS landed_rows FROM raw_brewery_records
