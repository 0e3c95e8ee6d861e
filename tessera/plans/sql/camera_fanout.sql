-- Per needed camera: cubes and frames that needed it, largest waiting list.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
pf AS (SELECT cam_id, ts, count(*) AS w FROM need GROUP BY cam_id, ts)
SELECT n.cam_id, count(DISTINCT n.cube_id) AS cubes, count(DISTINCT n.ts) AS frames,
       (SELECT max(w) FROM pf WHERE pf.cam_id = n.cam_id) AS max_waiters
FROM need n GROUP BY n.cam_id;
