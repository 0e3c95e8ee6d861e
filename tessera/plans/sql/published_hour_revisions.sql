-- Figures of every frame hour, counted anew at each full hour that follows a delivery for it.
WITH deliveries AS (SELECT ts, arrived_at FROM frame_requests UNION ALL SELECT ts, arrived_at FROM tile_arrivals),
publications AS (SELECT DISTINCT date_trunc('hour', ts) AS hour, date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS p
    FROM deliveries),
taken AS (SELECT hour, p, ts, cube_id, arg_max(cameras, seq) AS cameras
    FROM publications JOIN (SELECT DISTINCT ON (seq) ts, cube_id, seq, coalesce(cameras, []) AS cameras, arrived_at
        FROM frame_requests) ON date_trunc('hour', ts) = hour AND arrived_at < p
    GROUP BY ALL),
need AS (SELECT DISTINCT hour, p, ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM taken),
came AS (SELECT ts, cam_id, min(arrived_at) AS came_at FROM tile_arrivals GROUP BY ALL),
judged AS (SELECT hour, p, ts, cube_id, bool_and(came_at IS NOT NULL AND came_at < p) AS complete
    FROM need LEFT JOIN came USING (ts, cam_id) GROUP BY ALL),
figures AS (SELECT hour, p, count(*) FILTER (WHERE complete) AS completed, count(*) FILTER (WHERE NOT complete) AS waiting
    FROM publications LEFT JOIN judged USING (hour, p) GROUP BY ALL),
changed AS (SELECT * FROM figures WINDOW w AS (PARTITION BY hour ORDER BY p)
    QUALIFY completed <> lag(completed, 1, 0) OVER w OR waiting <> lag(waiting, 1, 0) OVER w)
SELECT hour, p AS published_at, row_number() OVER (PARTITION BY hour ORDER BY p) AS version, completed, waiting FROM changed
