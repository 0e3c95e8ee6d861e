-- Needed cameras of current requests that arrived, with the first arrival seq.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (
  SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id
  FROM latest),
seen AS (SELECT ts, cam_id, min(seq) AS first_seq FROM tile_arrivals GROUP BY ts, cam_id),
pairs AS (SELECT need.*, seen.first_seq FROM need LEFT JOIN seen USING (ts, cam_id)),
status AS (
  SELECT l.ts, l.cube_id, l.seq, l.cameras,
         count(p.cam_id) AS required, count(p.cam_id) - count(p.first_seq) AS remaining,
         max(p.first_seq) AS last_seq, arg_max(p.cam_id, p.first_seq) AS last_arrived,
         coalesce(list_sort(list(p.cam_id) FILTER (WHERE p.cam_id IS NOT NULL AND p.first_seq IS NULL)), []::VARCHAR[]) AS missing_cameras
  FROM latest l LEFT JOIN pairs p ON p.ts = l.ts AND p.cube_id = l.cube_id
  GROUP BY l.ts, l.cube_id, l.seq, l.cameras)
SELECT ts, cube_id, cam_id, seq AS request_seq, first_seq FROM pairs WHERE first_seq IS NOT NULL;
