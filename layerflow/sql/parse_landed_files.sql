-- Records of valid landed bodies: a JSON array of objects, or one object per non-empty line.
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
r AS (SELECT file_name, landed_at, unnest(objs) AS e FROM o WHERE ok)
SELECT file_name, landed_at,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.brewery_type') AS brewery_type, json_extract_string(e, '$.address_1') AS address_1,
       json_extract_string(e, '$.address_2') AS address_2, json_extract_string(e, '$.address_3') AS address_3,
       json_extract_string(e, '$.city') AS city, json_extract_string(e, '$.state_province') AS state_province,
       json_extract_string(e, '$.postal_code') AS postal_code, json_extract_string(e, '$.country') AS country,
       CASE WHEN regexp_matches(trim(json_extract_string(e, '$.longitude')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(json_extract_string(e, '$.longitude')) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(trim(json_extract_string(e, '$.latitude')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(trim(json_extract_string(e, '$.latitude')) AS DOUBLE) END AS latitude,
       json_extract_string(e, '$.phone') AS phone, json_extract_string(e, '$.website_url') AS website_url,
       json_extract_string(e, '$.state') AS state, json_extract_string(e, '$.street') AS street,
       json_extract_string(e, '$.country_code') AS country_code
FROM r
