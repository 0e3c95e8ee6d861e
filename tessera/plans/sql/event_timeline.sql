-- Both feeds as one timeline ordered by ts then seq, replays once.
WITH rows AS (
  SELECT DISTINCT 'request' AS feed, seq, ts, cube_id AS id, arrived_at FROM frame_requests
  UNION
  SELECT DISTINCT 'arrival', seq, ts, cam_id, arrived_at FROM tile_arrivals)
SELECT row_number() OVER (ORDER BY ts, seq) AS pos, feed, seq, ts, id, arrived_at FROM rows;
