-- Status of the highest-seq request per (ts, cube_id) over the whole input (no expiry).
WITH latest AS (
  SELECT ts, cube_id, seq, cameras FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
seen AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals),
pairs AS (SELECT need.*, seen.cam_id IS NOT NULL AS arrived FROM need LEFT JOIN seen USING (ts, cam_id)),
st AS (SELECT l.ts, l.cube_id, l.seq, l.cameras, count(p.cam_id) AS required,
              count(p.cam_id) FILTER (WHERE NOT p.arrived) AS remaining
       FROM latest l LEFT JOIN pairs p ON p.ts = l.ts AND p.cube_id = l.cube_id
       GROUP BY l.ts, l.cube_id, l.seq, l.cameras)
SELECT *, CASE WHEN required = 0 THEN 'empty' WHEN remaining = 0 THEN 'completed' ELSE 'waiting' END AS status
FROM st;
