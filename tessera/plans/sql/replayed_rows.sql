-- Seq values delivered more than once, and whether the copies are equal.
SELECT 'request' AS feed, seq, count(*) AS copies,
       count(DISTINCT {'ts': ts, 'cube_id': cube_id, 'cameras': cameras, 'arrived_at': arrived_at}) = 1 AS identical
FROM frame_requests GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'arrival', seq, count(*), count(DISTINCT {'ts': ts, 'cam_id': cam_id, 'arrived_at': arrived_at}) = 1
FROM tile_arrivals GROUP BY seq HAVING count(*) > 1;
