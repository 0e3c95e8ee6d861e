-- Rows delivered 25 minutes or more after their frame time.
WITH rows AS (
  SELECT DISTINCT 'request' AS feed, seq, ts, cube_id AS id, arrived_at FROM frame_requests
  UNION ALL
  SELECT DISTINCT 'arrival', seq, ts, cam_id, arrived_at FROM tile_arrivals)
SELECT feed, seq, ts, id, arrived_at, floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000.0)::BIGINT AS late_seconds
FROM rows WHERE arrived_at >= ts + INTERVAL 25 MINUTE;
