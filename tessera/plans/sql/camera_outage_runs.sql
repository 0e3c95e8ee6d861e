-- Runs of three or more consecutive needed frames a camera missed.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
needed AS (SELECT DISTINCT ts, cam_id FROM need),
ok AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals WHERE arrived_at < ts + INTERVAL 25 MINUTE),
f AS (SELECT n.cam_id, n.ts, ok.cam_id IS NULL AS missed FROM needed n LEFT JOIN ok USING (ts, cam_id)),
g AS (SELECT *, row_number() OVER (PARTITION BY cam_id ORDER BY ts)
               - row_number() OVER (PARTITION BY cam_id, missed ORDER BY ts) AS grp FROM f)
SELECT cam_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS frames
FROM g WHERE missed GROUP BY cam_id, grp HAVING count(*) >= 3;
