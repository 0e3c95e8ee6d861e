-- Status of every latest kept request when its frame closes (per-row two-feed clock).
WITH rows AS (
  SELECT DISTINCT 'request' AS feed, seq, ts, cube_id, cameras, NULL::VARCHAR AS cam_id FROM frame_requests
  UNION ALL
  SELECT DISTINCT 'arrival', seq, ts, NULL, NULL::VARCHAR[], cam_id FROM tile_arrivals),
c AS (SELECT *, max(CASE WHEN feed = 'request' THEN ts END) OVER w AS mr,
                max(CASE WHEN feed = 'arrival' THEN ts END) OVER w AS ma
      FROM rows WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kept AS (SELECT * FROM c
         WHERE NOT coalesce(ts + INTERVAL 25 MINUTE <= CASE WHEN mr IS NULL OR ma IS NULL THEN NULL ELSE least(mr, ma) END, false)),
latest AS (SELECT ts, cube_id, seq, cameras FROM kept WHERE feed = 'request'
           QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
seen AS (SELECT DISTINCT ts, cam_id FROM kept WHERE feed = 'arrival'),
pairs AS (SELECT need.*, seen.cam_id IS NOT NULL AS arrived FROM need LEFT JOIN seen USING (ts, cam_id)),
status AS (
  SELECT l.ts, l.cube_id, l.seq, count(p.cam_id) AS required,
         count(p.cam_id) FILTER (WHERE NOT p.arrived) AS remaining,
         coalesce(list_sort(list(p.cam_id) FILTER (WHERE NOT p.arrived)), []::VARCHAR[]) AS missing_cameras
  FROM latest l LEFT JOIN pairs p ON p.ts = l.ts AND p.cube_id = l.cube_id
  GROUP BY l.ts, l.cube_id, l.seq)
SELECT ts, cube_id, required, remaining,
       CASE WHEN required = 0 THEN 'empty' WHEN remaining = 0 THEN 'completed' ELSE 'unmatched' END AS status
FROM status;
