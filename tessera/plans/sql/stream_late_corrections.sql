-- Outcomes over all rows against outcomes over the rows in time by the per-row two-feed clock, as signed rows.
WITH rows AS (
  SELECT DISTINCT 'request' AS feed, seq, ts, cube_id, cameras, NULL::VARCHAR AS cam_id FROM frame_requests
  UNION ALL
  SELECT DISTINCT 'arrival', seq, ts, NULL, NULL::VARCHAR[], cam_id FROM tile_arrivals),
c AS (SELECT *, max(CASE WHEN feed = 'request' THEN ts END) OVER w AS mr,
                max(CASE WHEN feed = 'arrival' THEN ts END) OVER w AS ma
      FROM rows WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
marked AS (SELECT *, coalesce(ts + INTERVAL 25 MINUTE
                  <= CASE WHEN mr IS NULL OR ma IS NULL THEN NULL ELSE least(mr, ma) END, false) AS late FROM c),
-- every row counts in run 1 (all rows), rows in time also in run -1
runs AS (SELECT 1 AS run, * FROM marked UNION ALL SELECT -1, * FROM marked WHERE NOT late),
latest AS (SELECT run, ts, cube_id, cameras FROM runs WHERE feed = 'request'
           QUALIFY row_number() OVER (PARTITION BY run, ts, cube_id ORDER BY seq DESC) = 1),
need AS (SELECT DISTINCT run, ts, cube_id, unnest(list_filter(cameras, lambda x: x IS NOT NULL)) AS cam_id FROM latest),
seen AS (SELECT DISTINCT run, ts, cam_id FROM runs WHERE feed = 'arrival'),
pairs AS (SELECT need.*, seen.cam_id IS NOT NULL AS arrived FROM need LEFT JOIN seen USING (run, ts, cam_id)),
told AS (
  SELECT run, CASE WHEN bool_and(arrived) THEN 'completed' ELSE 'unmatched' END AS kind, ts, cube_id,
         NULL::VARCHAR AS cam_id, count(*) FILTER (WHERE NOT arrived) AS remaining
  FROM pairs GROUP BY run, ts, cube_id
  UNION ALL SELECT DISTINCT run, 'missing', ts, NULL, cam_id, NULL FROM pairs WHERE NOT arrived
  UNION ALL SELECT run, 'orphan', ts, NULL, cam_id, NULL FROM seen ANTI JOIN need USING (run, ts, cam_id))
SELECT sum(run)::INTEGER AS change, kind, ts, cube_id, cam_id, remaining
FROM told GROUP BY kind, ts, cube_id, cam_id, remaining HAVING sum(run) <> 0;
