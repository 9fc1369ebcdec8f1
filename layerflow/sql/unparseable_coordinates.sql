-- Raw rows whose coordinate text is no number or out of range.
WITH p AS (
  SELECT file_name, id, longitude, latitude,
         regexp_matches(trim(longitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS lon_ok,
         regexp_matches(trim(latitude), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS lat_ok
  FROM raw_brewery_records
),
v AS (
  SELECT *, CASE WHEN lon_ok THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lon,
            CASE WHEN lat_ok THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS lat
  FROM p
),
c AS (
  SELECT file_name, id, longitude, latitude,
         CASE WHEN (longitude IS NOT NULL AND NOT lon_ok) OR (latitude IS NOT NULL AND NOT lat_ok) THEN 'not_a_number'
              WHEN lon NOT BETWEEN -180 AND 180 OR lat NOT BETWEEN -90 AND 90 THEN 'out_of_range' END AS problem
  FROM v
)
SELECT * FROM c WHERE problem IS NOT NULL
