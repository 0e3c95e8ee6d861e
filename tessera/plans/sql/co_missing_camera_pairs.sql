-- Pairs of cameras missed together in five frames or more.
WITH latest AS (
  SELECT ts, cube_id, cameras FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
needed AS (SELECT DISTINCT ts, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
ok AS (SELECT DISTINCT ts, cam_id FROM tile_arrivals WHERE arrived_at < ts + INTERVAL 25 MINUTE),
missed AS (SELECT ts, cam_id FROM needed ANTI JOIN ok USING (ts, cam_id)),
held AS (SELECT cam_id, count(*) AS n FROM missed GROUP BY cam_id),
pairs AS (
  SELECT a.cam_id AS cam_a, b.cam_id AS cam_b, count(*) AS frames
  FROM missed a JOIN missed b ON a.ts = b.ts AND a.cam_id < b.cam_id GROUP BY ALL HAVING count(*) >= 5)
SELECT cam_a, cam_b, frames, frames / (x.n + y.n - frames)::DOUBLE AS jaccard
FROM pairs JOIN held x ON x.cam_id = cam_a JOIN held y ON y.cam_id = cam_b;
