-- Per raw file: records, ids, key range and lateness against the time in its name.
WITH f AS (
  SELECT file_name, max(landed_at) AS landed_at, count(*) AS records, count(DISTINCT id) AS ids,
         count(*) FILTER (WHERE id IS NULL) AS null_ids, min(id) AS min_id, max(id) AS max_id
  FROM raw_brewery_records GROUP BY file_name
)
SELECT file_name, landed_at,
       timezone('UTC', strptime(substr(file_name, 1, 26), '%Y_%m_%d_%H_%M_%S_%f')) AS name_time,
       records, ids, null_ids, min_id, max_id,
       epoch_us(landed_at) - epoch_us(timezone('UTC', strptime(substr(file_name, 1, 26), '%Y_%m_%d_%H_%M_%S_%f'))) > 3600000000 AS late
FROM f
