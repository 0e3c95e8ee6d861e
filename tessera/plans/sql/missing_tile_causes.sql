-- Tiles missing at the 25-minute deadline with the first cause that holds.
WITH taken AS (SELECT * FROM frame_requests WHERE arrived_at < ts + INTERVAL 25 MINUTE
    QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM taken),
missing AS (SELECT * FROM need n WHERE NOT EXISTS (FROM tile_arrivals a
    WHERE a.ts = n.ts AND a.cam_id = n.cam_id AND a.arrived_at < a.ts + INTERVAL 25 MINUTE)),
listed AS (SELECT DISTINCT unnest(cameras) AS cam_id FROM frame_requests),
unknown AS (SELECT ts, seq, translate(cam_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
    FROM tile_arrivals WHERE cam_id NOT IN (SELECT cam_id FROM listed WHERE cam_id IS NOT NULL)),
folded AS (SELECT *, translate(cam_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a FROM missing),
near AS (SELECT f.ts, f.cam_id, min(seq) AS seq FROM folded f JOIN unknown u ON f.ts = u.ts
    WHERE a = b OR len(list_filter(range(0, greatest(length(a), length(b))::BIGINT), lambda i:
        (length(a) = length(b) AND substring(a, 1, i) = substring(b, 1, i) AND substring(a, i + 2) = substring(b, i + 2))
        OR (length(a) = length(b) + 1 AND substring(a, 1, i) || substring(a, i + 2) = b)
        OR (length(b) = length(a) + 1 AND substring(b, 1, i) || substring(b, i + 2) = a))) > 0
    GROUP BY ALL),
late AS (SELECT m.ts, m.cam_id, min(seq) AS seq FROM missing m JOIN tile_arrivals a USING (ts, cam_id) GROUP BY ALL),
beside AS (SELECT m.ts, m.cam_id, min(seq) AS seq FROM missing m JOIN tile_arrivals a ON a.cam_id = m.cam_id
    AND a.ts IN (m.ts - INTERVAL 1 SECOND, m.ts + INTERVAL 1 SECOND)
    WHERE NOT EXISTS (FROM need n WHERE n.ts = a.ts AND n.cam_id = a.cam_id) GROUP BY ALL)
SELECT m.ts, m.cam_id,
    CASE WHEN l.seq IS NOT NULL THEN 'late' WHEN i.seq IS NOT NULL THEN 'id' WHEN b.seq IS NOT NULL THEN 'time' ELSE 'none' END AS cause,
    coalesce(l.seq, i.seq, b.seq) AS found_seq
FROM missing m LEFT JOIN late l USING (ts, cam_id) LEFT JOIN near i USING (ts, cam_id) LEFT JOIN beside b USING (ts, cam_id)
