-- Landed files whose body is neither a JSON array of objects nor JSON Lines of objects, with the reason.
WITH f AS (
  SELECT file_name, landed_at, body,
         coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false) AS is_array,
         list_filter(string_split_regex(body, '\r?\n'), lambda l: trim(l) <> '') AS lines
  FROM landed_files
),
c AS (
  SELECT file_name, landed_at,
         CASE WHEN is_array THEN len(list_filter(json_extract(CASE WHEN is_array THEN body END, '$[*]'), lambda e: json_type(e) <> 'OBJECT')) = 0
              ELSE len(lines) > 0 AND len(list_filter(lines, lambda l: coalesce(json_type(CASE WHEN json_valid(l) THEN l END), '') <> 'OBJECT')) = 0
         END AS ok,
         CASE WHEN is_array THEN 'array element is not an object'
              WHEN ltrim(body) LIKE '[%' THEN 'malformed JSON'
              WHEN len(list_filter(lines, lambda l: NOT json_valid(l))) > 0 THEN 'malformed JSON'
              ELSE 'line is not a JSON object' END AS reason
  FROM f
)
SELECT file_name, landed_at, reason FROM c WHERE NOT ok
