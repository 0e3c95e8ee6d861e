-- Per frame outcome counts under the 25-minute deadline.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
counted AS (SELECT * FROM latest WHERE arrived_at < ts + INTERVAL 25 MINUTE),
cneed AS (SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM counted),
cseen AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals WHERE arrived_at < ts + INTERVAL 25 MINUTE),
cpairs AS (SELECT cneed.*, cseen.cam_id IS NOT NULL AS arrived FROM cneed LEFT JOIN cseen USING (ts, cam_id)),
cstatus AS (
  SELECT c.ts, c.cube_id, count(p.cam_id) AS required,
         count(p.cam_id) FILTER (WHERE NOT p.arrived) AS remaining
  FROM counted c LEFT JOIN cpairs p ON p.ts = c.ts AND p.cube_id = c.cube_id
  GROUP BY c.ts, c.cube_id),
frames AS (SELECT ts FROM frame_requests UNION SELECT ts FROM tile_arrivals),
pr AS (SELECT ts, count(*) AS requests, count(*) FILTER (WHERE required > 0 AND remaining = 0) AS completed,
              count(*) FILTER (WHERE remaining > 0) AS unmatched, count(*) FILTER (WHERE required = 0) AS empty
       FROM cstatus GROUP BY ts),
m AS (SELECT ts, count(DISTINCT cam_id) AS missing FROM cpairs WHERE NOT arrived GROUP BY ts),
o AS (SELECT ts, count(*) AS orphans FROM cseen
      WHERE NOT EXISTS (SELECT 1 FROM cneed n WHERE n.ts = cseen.ts AND n.cam_id = cseen.cam_id) GROUP BY ts)
SELECT f.ts, coalesce(requests, 0) AS requests, coalesce(completed, 0) AS completed,
       coalesce(unmatched, 0) AS unmatched, coalesce(empty, 0) AS empty,
       coalesce(missing, 0) AS missing, coalesce(orphans, 0) AS orphans
FROM frames f LEFT JOIN pr USING (ts) LEFT JOIN m USING (ts) LEFT JOIN o USING (ts);
