-- Per feed and hour of frame time: distinct rows, frames and ids, and rows delivered 25+ minutes late.
WITH rows AS (
  SELECT DISTINCT 'request' AS feed, seq, ts, cube_id AS id, arrived_at FROM frame_requests
  UNION ALL
  SELECT DISTINCT 'arrival', seq, ts, cam_id, arrived_at FROM tile_arrivals)
SELECT feed, (date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour,
       count(DISTINCT seq) AS rows, count(DISTINCT ts) AS frames, count(DISTINCT id) AS ids,
       count(DISTINCT seq) FILTER (WHERE arrived_at >= ts + INTERVAL 25 MINUTE) AS late_rows
FROM rows GROUP BY ALL;
