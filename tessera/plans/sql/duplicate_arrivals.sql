-- Tiles delivered under two or more seq values.
SELECT ts, cam_id, count(DISTINCT seq) AS deliveries,
       arg_min(arrived_at, seq) AS first_arrived_at, arg_max(arrived_at, seq) AS last_arrived_at,
       floor((epoch_us(arg_max(arrived_at, seq)) - epoch_us(arg_min(arrived_at, seq))) / 1000000.0)::BIGINT AS spread_seconds
FROM tile_arrivals GROUP BY ts, cam_id HAVING count(DISTINCT seq) >= 2;
