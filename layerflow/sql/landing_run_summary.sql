-- Landing runs: files in name-time order, a new run after a gap of more than ten minutes.
WITH f AS (
  SELECT file_name, epoch_us(strptime(substr(file_name, 1, 26), '%Y_%m_%d_%H_%M_%S_%f')) AS t,
         count(*) AS records, min(id) AS min_id, max(id) AS max_id
  FROM raw_brewery_records GROUP BY file_name
),
o AS (
  SELECT *, lag(t) OVER w AS pt, lag(min_id) OVER w AS pmin, lag(max_id) OVER w AS pmax
  FROM f WINDOW w AS (ORDER BY t, file_name)
),
s AS (
  SELECT *, pt IS NULL OR t - pt > 600000000 AS first_in_run,
         sum(CASE WHEN pt IS NULL OR t - pt > 600000000 THEN 1 ELSE 0 END) OVER (ORDER BY t, file_name) AS run
  FROM o
),
first_run AS (
  SELECT r.id, min(s.run) AS run FROM raw_brewery_records r JOIN s USING (file_name)
  WHERE r.id IS NOT NULL GROUP BY r.id
),
new_ids AS (SELECT run, count(*) AS n FROM first_run GROUP BY run)
SELECT make_timestamp(min(t)) AS started, make_timestamp(max(t)) AS ended, count(*) AS files,
       sum(records)::BIGINT AS records, coalesce(any_value(new_ids.n), 0) AS new_ids,
       CASE WHEN bool_and(coalesce(first_in_run OR min_id > pmax, false)) THEN 'ascending'
            WHEN bool_and(coalesce(first_in_run OR max_id < pmin, false)) THEN 'descending'
            ELSE 'mixed' END AS "order"
FROM s LEFT JOIN new_ids USING (run)
GROUP BY s.run
