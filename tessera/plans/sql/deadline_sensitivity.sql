-- Current requests, completions and misses under several deadlines.
WITH ttls AS (SELECT * FROM (VALUES (1), (5), (25), (60), (-1)) t(k)),
req AS (SELECT t.k, r.* FROM ttls t JOIN frame_requests r ON t.k = -1 OR r.arrived_at < r.ts + to_minutes(t.k)),
arr AS (SELECT t.k, a.* FROM ttls t JOIN tile_arrivals a ON t.k = -1 OR a.arrived_at < a.ts + to_minutes(t.k)),
latest AS (SELECT * FROM req QUALIFY row_number() OVER (PARTITION BY k, ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT k, ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
seen AS (SELECT DISTINCT k, ts, cam_id FROM arr),
pairs AS (SELECT need.*, seen.cam_id IS NOT NULL AS arrived FROM need LEFT JOIN seen USING (k, ts, cam_id)),
st AS (SELECT l.k, l.ts, l.cube_id, count(p.cam_id) AS required, count(p.cam_id) FILTER (WHERE NOT p.arrived) AS remaining
       FROM latest l LEFT JOIN pairs p ON p.k = l.k AND p.ts = l.ts AND p.cube_id = l.cube_id
       GROUP BY l.k, l.ts, l.cube_id)
SELECT CAST(CASE WHEN t.k = -1 THEN NULL ELSE t.k END AS INTEGER) AS ttl_minutes,
       count(st.cube_id) AS requests,
       count(st.cube_id) FILTER (WHERE required > 0 AND remaining = 0) AS completed,
       count(st.cube_id) FILTER (WHERE remaining > 0) AS unmatched
FROM ttls t LEFT JOIN st ON st.k = t.k GROUP BY t.k;
