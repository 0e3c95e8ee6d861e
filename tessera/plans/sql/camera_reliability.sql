-- Per camera delivery record under the 25-minute deadline.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
needed AS (SELECT DISTINCT ts, cam_id FROM need),
firsts AS (SELECT ts, cam_id, min(arrived_at) AS first_at FROM tile_arrivals GROUP BY ts, cam_id),
j AS (SELECT coalesce(n.cam_id, f.cam_id) AS cam_id, n.ts IS NOT NULL AS is_needed, f.ts IS NOT NULL AS arrived,
             coalesce(f.first_at < f.ts + INTERVAL 25 MINUTE, false) AS on_time
      FROM needed n FULL JOIN firsts f ON n.ts = f.ts AND n.cam_id = f.cam_id),
c AS (SELECT cam_id, count(*) FILTER (WHERE is_needed) AS needed,
             count(*) FILTER (WHERE is_needed AND arrived AND on_time) AS on_time,
             count(*) FILTER (WHERE is_needed AND arrived AND NOT on_time) AS late,
             count(*) FILTER (WHERE is_needed AND NOT arrived) AS never,
             count(*) FILTER (WHERE NOT is_needed AND arrived) AS unrequested
      FROM j GROUP BY cam_id)
SELECT *, CASE WHEN needed > 0 THEN (late + never)::DOUBLE / needed END AS miss_rate FROM c;
