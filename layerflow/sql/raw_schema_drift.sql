-- Valid landed files with fields outside the 16-field contract, missing contract fields, or numeric coordinates.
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
contract AS (SELECT ['id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city', 'state_province',
                     'postal_code', 'country', 'longitude', 'latitude', 'phone', 'website_url', 'state', 'street'] AS fields),
valid AS (SELECT DISTINCT file_name FROM o WHERE ok),
r AS (SELECT file_name, unnest(objs) AS e FROM o WHERE ok),
per_file AS (
  SELECT file_name, list_distinct(flatten(list(json_keys(e)))) AS present,
         bool_or(json_type(e, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR json_type(e, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numeric_coordinates
  FROM r GROUP BY file_name
),
d AS (
  SELECT v.file_name,
         list_sort(list_filter(coalesce(p.present, []), lambda k: NOT list_contains(c.fields, k))) AS extra_fields,
         list_sort(list_filter(c.fields, lambda k: NOT list_contains(coalesce(p.present, []), k))) AS missing_fields,
         coalesce(p.numeric_coordinates, false) AS numeric_coordinates
  FROM valid v LEFT JOIN per_file p USING (file_name), contract c
)
SELECT * FROM d WHERE len(extra_fields) > 0 OR len(missing_fields) > 0 OR numeric_coordinates
