-- Per needed camera: requests it held up by arriving last, and those that only it kept open.
WITH latest AS (SELECT * FROM frame_requests WHERE arrived_at < ts + INTERVAL 25 MINUTE
    QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
came AS (SELECT ts, cam_id, min(arrived_at) AS came_at FROM tile_arrivals
    WHERE arrived_at < ts + INTERVAL 25 MINUTE GROUP BY ALL),
pairs AS (SELECT need.*, came_at FROM need LEFT JOIN came USING (ts, cam_id)),
judged AS (SELECT p.*, count(*) OVER w AS n, count(came_at) OVER w AS arrived,
    (SELECT max(o.came_at) FROM pairs o WHERE o.ts = p.ts AND o.cube_id = p.cube_id AND o.cam_id <> p.cam_id) AS other
    FROM pairs p WINDOW w AS (PARTITION BY ts, cube_id))
SELECT cam_id, count(*) AS needed,
    count(*) FILTER (WHERE n > 1 AND arrived = n AND came_at > other) AS held_up,
    coalesce(sum(epoch_us(came_at) - epoch_us(other)) FILTER (WHERE n > 1 AND arrived = n AND came_at > other), 0)::BIGINT AS held_up_us,
    count(*) FILTER (WHERE came_at IS NULL AND arrived = n - 1) AS sole_missing
FROM judged GROUP BY cam_id
