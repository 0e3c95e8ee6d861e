-- Per frame: requesting cubes and request deliveries, arrived cameras and arrival deliveries.
WITH r AS (SELECT ts, list_sort(list(DISTINCT cube_id)) AS cubes, count(DISTINCT seq) AS requests
           FROM frame_requests GROUP BY ts),
a AS (SELECT ts, list_sort(list(DISTINCT cam_id)) AS cameras_arrived, count(DISTINCT seq) AS arrivals
      FROM tile_arrivals GROUP BY ts)
SELECT coalesce(r.ts, a.ts) AS ts, coalesce(cubes, []::VARCHAR[]) AS cubes, coalesce(requests, 0) AS requests,
       coalesce(cameras_arrived, []::VARCHAR[]) AS cameras_arrived, coalesce(arrivals, 0) AS arrivals
FROM r FULL JOIN a ON r.ts = a.ts;
