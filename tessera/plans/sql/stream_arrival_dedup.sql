-- First kept delivery per (ts, cam_id) under the one-feed clock (largest ts taken so far).
WITH rows AS (SELECT DISTINCT seq, ts, cam_id, arrived_at FROM tile_arrivals),
c AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock FROM rows),
kept AS (SELECT * FROM c WHERE NOT coalesce(ts + INTERVAL 25 MINUTE <= clock, false))
SELECT ts, cam_id, seq, arrived_at FROM kept
QUALIFY row_number() OVER (PARTITION BY ts, cam_id ORDER BY seq) = 1;
