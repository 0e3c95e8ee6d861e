-- Arrival ids equal to a requested id only after normalisation.
WITH req AS (SELECT DISTINCT x AS req_id FROM (SELECT unnest(cameras) AS x FROM frame_requests) WHERE x IS NOT NULL),
rn AS (SELECT req_id, lower(regexp_replace(replace(replace(replace(replace(req_id, chr(8203), ''), chr(8204), ''), chr(8205), ''), chr(65279), ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS k FROM req),
arr AS (SELECT cam_id, count(DISTINCT seq) AS rows, lower(regexp_replace(replace(replace(replace(replace(cam_id, chr(8203), ''), chr(8204), ''), chr(8205), ''), chr(65279), ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS k FROM tile_arrivals GROUP BY cam_id)
SELECT arr.cam_id, list_sort(list(rn.req_id)) AS matches, arr.rows
FROM arr JOIN rn ON rn.k = arr.k
WHERE arr.cam_id NOT IN (SELECT req_id FROM req)
GROUP BY arr.cam_id, arr.rows;
