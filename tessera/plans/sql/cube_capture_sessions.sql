-- Capture sessions per cube (gaps of at most 10 seconds) and their completion share.
WITH latest AS (
  SELECT ts, cube_id, seq, cameras, arrived_at FROM frame_requests
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
seen AS (SELECT ts, cam_id, min(seq) AS first_seq, min(arrived_at) AS first_at FROM tile_arrivals GROUP BY ts, cam_id),
pairs AS (SELECT need.*, seen.first_seq, seen.first_at FROM need LEFT JOIN seen USING (ts, cam_id)),
status AS (
  SELECT l.ts, l.cube_id, l.seq, l.arrived_at, count(p.cam_id) AS required,
         count(p.cam_id) - count(p.first_seq) AS remaining
  FROM latest l LEFT JOIN pairs p ON p.ts = l.ts AND p.cube_id = l.cube_id
  GROUP BY l.ts, l.cube_id, l.seq, l.arrived_at),
s AS (SELECT cube_id, ts, required > 0 AND remaining = 0 AS done,
             CASE WHEN lag(ts) OVER (PARTITION BY cube_id ORDER BY ts) IS NULL
                    OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY cube_id ORDER BY ts)) > 10 THEN 1 ELSE 0 END AS new
      FROM status),
n AS (SELECT *, sum(new) OVER (PARTITION BY cube_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM s)
SELECT cube_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS frames,
       count(*) FILTER (WHERE done) AS completed, (count(*) FILTER (WHERE done))::DOUBLE / count(*) AS rate
FROM n GROUP BY cube_id, session;
