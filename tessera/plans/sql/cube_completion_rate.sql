-- Completion share per cube under the 25-minute deadline.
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
fr AS (SELECT cube_id, count(*) AS frames FROM latest GROUP BY cube_id),
oc AS (SELECT cube_id, count(*) FILTER (WHERE required > 0 AND remaining = 0) AS completed,
              count(*) FILTER (WHERE remaining > 0) AS unmatched FROM cstatus GROUP BY cube_id)
SELECT cube_id, frames, coalesce(completed, 0) AS completed, coalesce(unmatched, 0) AS unmatched,
       CASE WHEN coalesce(completed, 0) + coalesce(unmatched, 0) > 0
            THEN completed::DOUBLE / (completed + unmatched) END AS rate
FROM fr LEFT JOIN oc USING (cube_id);
