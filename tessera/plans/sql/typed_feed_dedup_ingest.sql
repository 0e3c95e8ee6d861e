-- Each delivered row once, values unchanged.
SELECT DISTINCT 'request' AS feed, seq, ts, cube_id, cameras, NULL::VARCHAR AS cam_id, arrived_at FROM frame_requests
UNION ALL
SELECT DISTINCT 'arrival', seq, ts, NULL, NULL::VARCHAR[], cam_id, arrived_at FROM tile_arrivals;
