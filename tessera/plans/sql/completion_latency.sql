-- Latency of each completed request after its frame time and its own delivery.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
seen AS (SELECT ts, cam_id, min(seq) AS first_seq, min(arrived_at) AS first_at FROM tile_arrivals GROUP BY ts, cam_id),
pairs AS (SELECT need.*, seen.first_seq, seen.first_at FROM need LEFT JOIN seen USING (ts, cam_id)),
status AS (
  SELECT l.ts, l.cube_id, l.seq, l.arrived_at, count(p.cam_id) AS required,
         count(p.cam_id) - count(p.first_seq) AS remaining
  FROM latest l LEFT JOIN pairs p ON p.ts = l.ts AND p.cube_id = l.cube_id
  GROUP BY l.ts, l.cube_id, l.seq, l.arrived_at),
last AS (SELECT ts, cube_id, max(first_at) AS last_tile FROM pairs GROUP BY ts, cube_id),
done AS (SELECT s.ts, s.cube_id, greatest(s.arrived_at, last.last_tile) AS completed_at, s.arrived_at
         FROM status s JOIN last USING (ts, cube_id) WHERE s.required > 0 AND s.remaining = 0)
SELECT ts, cube_id, completed_at, floor((epoch_us(completed_at) - epoch_us(ts)) / 1000.0)::BIGINT AS after_frame_ms,
       floor((epoch_us(completed_at) - epoch_us(arrived_at)) / 1000.0)::BIGINT AS after_request_ms
FROM done;
