-- Current (highest seq) version of each (ts, cube_id) and the number of versions.
SELECT ts, cube_id, seq, cameras, arrived_at,
       count(DISTINCT seq) OVER (PARTITION BY ts, cube_id) AS versions
FROM frame_requests
QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY seq DESC) = 1;
