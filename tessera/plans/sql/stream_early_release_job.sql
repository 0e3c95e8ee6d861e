-- Per (ts, cube_id) the highest-seq request version that completed while it was current.
WITH versions AS (SELECT DISTINCT ts, cube_id, seq, cameras FROM frame_requests),
v AS (SELECT *, lead(seq) OVER (PARTITION BY ts, cube_id ORDER BY seq) AS next_seq FROM versions),
need AS (SELECT DISTINCT ts, cube_id, seq, next_seq, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM v),
seen AS (SELECT ts, cam_id, min(seq) AS first_seq FROM tile_arrivals GROUP BY ts, cam_id),
p AS (SELECT need.*, seen.first_seq FROM need LEFT JOIN seen USING (ts, cam_id)),
st AS (SELECT ts, cube_id, seq, next_seq, count(*) AS required, count(first_seq) AS got,
              max(first_seq) AS last_seq, arg_max(cam_id, first_seq) AS last_arrived
       FROM p GROUP BY ts, cube_id, seq, next_seq),
emitted AS (SELECT * FROM st WHERE got = required AND (next_seq IS NULL OR greatest(seq, last_seq) < next_seq)
            QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1)
SELECT e.ts, e.cube_id, e.seq, v.cameras, e.required,
       CASE WHEN e.last_seq > e.seq THEN e.last_arrived ELSE list_filter(v.cameras, lambda x: x IS NOT NULL)[-1] END AS last_cam,
       CASE WHEN e.last_seq > e.seq THEN 'arrival' ELSE 'request' END AS completed_by
FROM emitted e JOIN versions v USING (ts, cube_id, seq);
