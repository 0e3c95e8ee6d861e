-- Requests whose outcome under the deadline differs from the outcome with all late rows.
WITH final AS (WITH l AS (SELECT * FROM frame_requests  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
   nd AS (SELECT DISTINCT ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM l),
   sn AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals ),
   p AS (SELECT nd.*, sn.cam_id IS NOT NULL AS arrived FROM nd LEFT JOIN sn USING (ts, cam_id))
   SELECT l.ts, l.cube_id, l.seq,
          CASE WHEN count(p.cam_id) = 0 THEN 'empty'
               WHEN count(p.cam_id) FILTER (WHERE NOT p.arrived) = 0 THEN 'completed' ELSE 'unmatched' END AS status
   FROM l LEFT JOIN p ON p.ts = l.ts AND p.cube_id = l.cube_id GROUP BY l.ts, l.cube_id, l.seq),
early AS (WITH l AS (SELECT * FROM frame_requests WHERE arrived_at < ts + INTERVAL 25 MINUTE QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
   nd AS (SELECT DISTINCT ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM l),
   sn AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals WHERE arrived_at < ts + INTERVAL 25 MINUTE),
   p AS (SELECT nd.*, sn.cam_id IS NOT NULL AS arrived FROM nd LEFT JOIN sn USING (ts, cam_id))
   SELECT l.ts, l.cube_id, l.seq,
          CASE WHEN count(p.cam_id) = 0 THEN 'empty'
               WHEN count(p.cam_id) FILTER (WHERE NOT p.arrived) = 0 THEN 'completed' ELSE 'unmatched' END AS status
   FROM l LEFT JOIN p ON p.ts = l.ts AND p.cube_id = l.cube_id GROUP BY l.ts, l.cube_id, l.seq)
SELECT f.ts, f.cube_id, coalesce(e.status, 'absent') AS deadline_status, f.status AS final_status, f.seq AS final_seq
FROM final f LEFT JOIN early e ON e.ts = f.ts AND e.cube_id = f.cube_id
WHERE coalesce(e.status, 'absent') <> f.status;
