-- Frame and camera pairs needed by two or more cubes.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
seen AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals)
SELECT n.ts, n.cam_id, count(*) AS cubes, bool_or(s.cam_id IS NOT NULL) AS arrived
FROM need n LEFT JOIN seen s ON s.ts = n.ts AND s.cam_id = n.cam_id
GROUP BY n.ts, n.cam_id HAVING count(*) >= 2;
