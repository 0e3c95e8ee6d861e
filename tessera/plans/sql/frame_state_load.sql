-- Entries held at the end of every minute in which a row arrived in time.
WITH req AS (SELECT * FROM frame_requests WHERE arrived_at < ts + INTERVAL 25 MINUTE),
arr AS (SELECT * FROM tile_arrivals WHERE arrived_at < ts + INTERVAL 25 MINUTE),
entries AS (
    SELECT 'f' AS kind, ts, '' AS id, arrived_at FROM req UNION ALL SELECT 'f', ts, '', arrived_at FROM arr
    UNION ALL SELECT 'r', ts, cube_id, arrived_at FROM req
    UNION ALL SELECT 'c', ts, cam_id, arrived_at FROM arr
    UNION ALL SELECT * FROM (SELECT 'c', ts, unnest(cameras) AS id, arrived_at FROM req) WHERE id IS NOT NULL),
held AS (SELECT kind, ts, id, min(arrived_at) AS start FROM entries GROUP BY ALL),
minutes AS (SELECT DISTINCT date_trunc('minute', arrived_at) AS minute FROM entries)
SELECT minute, count(*) FILTER (WHERE kind = 'f') AS frames, count(*) FILTER (WHERE kind = 'r') AS requests,
    count(*) FILTER (WHERE kind = 'c') AS cameras
FROM minutes LEFT JOIN held ON start < minute + INTERVAL 1 MINUTE AND minute + INTERVAL 1 MINUTE < ts + INTERVAL 25 MINUTE
GROUP BY minute
