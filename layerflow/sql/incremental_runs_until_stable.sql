-- Run after run: land ids above the mark in descending pages of 50; the mark
-- becomes the largest id of the last page that kept records; stop after a run lands nothing.
WITH RECURSIVE r(run, landed, mark_after) AS (
  SELECT CAST(0 AS BIGINT), CAST(-1 AS BIGINT), (SELECT max_id FROM ingest_state)
  UNION ALL
  SELECT r.run + 1,
         (SELECT count(*) FROM brewery_source b WHERE b.id IS NOT NULL AND (r.mark_after IS NULL OR b.id > r.mark_after)),
         coalesce(
           (SELECT id FROM (
              SELECT b.id, row_number() OVER (ORDER BY b.id DESC) AS rk, count(*) OVER () AS n
              FROM brewery_source b WHERE b.id IS NOT NULL AND (r.mark_after IS NULL OR b.id > r.mark_after)
            ) WHERE rk = 50 * ((n - 1) // 50) + 1),
           r.mark_after)
  FROM r WHERE r.landed <> 0
)
SELECT run, landed, mark_after FROM r WHERE run > 0
