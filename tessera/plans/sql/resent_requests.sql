-- Re-sent requests and how their camera sets changed.
WITH g AS (
  SELECT ts, cube_id, count(DISTINCT seq) AS versions, min(seq) AS first_seq, max(seq) AS last_seq
  FROM frame_requests GROUP BY ts, cube_id HAVING count(DISTINCT seq) >= 2),
v AS (SELECT DISTINCT seq, coalesce(list_sort(list_distinct(list_filter(cameras, lambda x: x IS NOT NULL))), []::VARCHAR[]) AS s FROM frame_requests)
SELECT g.ts, g.cube_id, versions, first_seq, last_seq, fv.s <> lv.s AS changed,
       list_sort(list_filter(lv.s, lambda x: NOT list_contains(fv.s, x))) AS added,
       list_sort(list_filter(fv.s, lambda x: NOT list_contains(lv.s, x))) AS removed
FROM g JOIN v fv ON fv.seq = g.first_seq JOIN v lv ON lv.seq = g.last_seq;
