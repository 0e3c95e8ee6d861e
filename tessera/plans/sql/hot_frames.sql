-- Top 50 frames by rows across both feeds.
WITH r AS (SELECT ts, count(DISTINCT seq) AS request_rows, count(DISTINCT cube_id) AS cubes FROM frame_requests GROUP BY ts),
a AS (SELECT ts, count(DISTINCT seq) AS arrival_rows, count(DISTINCT cam_id) AS cameras FROM tile_arrivals GROUP BY ts),
f AS (SELECT coalesce(r.ts, a.ts) AS ts, coalesce(request_rows, 0) AS request_rows,
             coalesce(arrival_rows, 0) AS arrival_rows, coalesce(cubes, 0) AS cubes, coalesce(cameras, 0) AS cameras
      FROM r FULL JOIN a ON r.ts = a.ts)
SELECT CAST(row_number() OVER (ORDER BY request_rows + arrival_rows DESC, ts) AS INTEGER) AS rank, ts,
       request_rows, arrival_rows, request_rows + arrival_rows AS total, cubes, cameras
FROM f ORDER BY rank LIMIT 50;
