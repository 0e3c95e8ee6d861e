-- Arrival presence per (ts, cam_id) with first and last delivery.
SELECT ts, cam_id, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(arrived_at, seq) AS first_arrived_at, count(DISTINCT seq) AS deliveries
FROM tile_arrivals GROUP BY ts, cam_id;
