-- Top-level fields of valid landed records: JSON kinds of their non-null values, non-null count, files.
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
r AS (SELECT file_name, unnest(objs) AS e FROM o WHERE ok),
kv AS (SELECT file_name, e, unnest(json_keys(e)) AS field_name FROM r),
t AS (
  SELECT file_name, field_name,
         CASE json_type(e, '$."' || field_name || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL ELSE 'number' END AS kind
  FROM kv
)
SELECT field_name, list_sort(coalesce(list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL)), [])) AS kinds,
       count(kind) AS non_null, count(DISTINCT file_name) AS files
FROM t GROUP BY field_name
