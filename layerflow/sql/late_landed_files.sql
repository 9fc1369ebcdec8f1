-- Raw and newly landed files visible more than an hour after the time in their name.
WITH f AS (
  SELECT file_name, landed_at, body,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS is_array,
         list_filter(string_split_regex(body, '\r?\n'), lambda l: trim(l) <> '') AS lines
  FROM landed_files
),
o AS (
  SELECT file_name, landed_at,
         CASE WHEN is_array THEN json_extract(CASE WHEN is_array THEN body END, '$[*]') ELSE list_transform(lines, lambda l: CASE WHEN json_valid(l) THEN l END) END AS objs,
         CASE WHEN is_array THEN len(list_filter(json_extract(CASE WHEN is_array THEN body END, '$[*]'), lambda e: json_type(e) <> 'OBJECT')) = 0
              ELSE len(lines) > 0 AND len(list_filter(lines, lambda l: coalesce(json_type(CASE WHEN json_valid(l) THEN l END), '') <> 'OBJECT')) = 0
         END AS ok
  FROM f
),
raw_files AS (SELECT file_name, max(landed_at) AS landed_at, count(*) AS n FROM raw_brewery_records GROUP BY file_name),
new_files AS (SELECT file_name, max(landed_at) AS landed_at, sum(CASE WHEN ok THEN len(objs) ELSE 0 END) AS n FROM o GROUP BY file_name),
files AS (
  SELECT coalesce(r.file_name, l.file_name) AS file_name,
         CASE WHEN r.landed_at IS NULL THEN l.landed_at WHEN l.landed_at IS NULL THEN r.landed_at ELSE greatest(r.landed_at, l.landed_at) END AS landed_at,
         coalesce(r.n, l.n, 0) AS records
  FROM raw_files r FULL OUTER JOIN new_files l ON r.file_name = l.file_name
),
t AS (SELECT *, timezone('UTC', strptime(substr(file_name, 1, 26), '%Y_%m_%d_%H_%M_%S_%f')) AS name_time FROM files)
SELECT file_name, name_time, landed_at, (epoch_us(landed_at) - epoch_us(name_time)) / 1000000.0 AS delay_seconds,
       CAST(records AS BIGINT) AS records
FROM t WHERE epoch_us(landed_at) - epoch_us(name_time) > 3600000000
