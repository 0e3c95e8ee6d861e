-- Unmatched requests and missing cameras of landed text under the per-line two-feed clock.
WITH req_tok AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM request_lines),
req_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(tok[1], '%Y-%m-%d%H:%M:%S') AT TIME ZONE 'UTC' END AS pts,
    CASE WHEN regexp_full_match(tok[3], '[+-]?[0-9]+') THEN TRY_CAST(tok[3] AS INTEGER) END AS n
  FROM req_tok),
req_checked AS (
  SELECT *, CASE WHEN len(tok) < 4 THEN 'tokens' WHEN pts IS NULL THEN 'time'
                 WHEN n IS NULL OR n < 0 OR n > len(tok) - 3 THEN 'count' END AS reason
  FROM req_parsed),
req_valid AS (
  SELECT path, line_no, line, landed_at, pts AS ts, tok[2] AS cube_id, list_slice(tok, 4, 3 + n) AS cameras
  FROM req_checked WHERE reason IS NULL), arr_tok AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM arrival_lines),
arr_checked AS (
  SELECT *, CASE WHEN len(tok) < 2 THEN 'tokens' WHEN pts IS NULL THEN 'time' END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(tok[1], '%Y-%m-%d%H:%M:%S') AT TIME ZONE 'UTC' END AS pts FROM arr_tok)),
arr_valid AS (
  SELECT path, line_no, line, landed_at, pts AS ts, tok[2] AS cam_id FROM arr_checked WHERE reason IS NULL),
lines AS (
  SELECT 'request' AS feed, path, line_no, line, landed_at, ts, cube_id, cameras, NULL::VARCHAR AS cam_id FROM req_valid
  UNION ALL
  SELECT 'arrival', path, line_no, line, landed_at, ts, NULL, NULL::VARCHAR[], cam_id FROM arr_valid),
ranked AS (SELECT *, row_number() OVER (ORDER BY landed_at, path, line_no) AS pos FROM lines),
firsts AS (SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY feed, line ORDER BY pos) = 1),
c AS (SELECT *, max(CASE WHEN feed = 'request' THEN ts END) OVER w AS mr,
                max(CASE WHEN feed = 'arrival' THEN ts END) OVER w AS ma
      FROM firsts WINDOW w AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kept AS (SELECT * FROM c
         WHERE NOT coalesce(ts + INTERVAL 25 MINUTE <= CASE WHEN mr IS NULL OR ma IS NULL THEN NULL ELSE least(mr, ma) END, false)),
latest AS (SELECT ts, cube_id, cameras FROM kept WHERE feed = 'request'
           QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY pos DESC) = 1),
need AS (SELECT DISTINCT ts, cube_id, unnest(cameras) AS cam_id FROM latest),
seen AS (SELECT DISTINCT ts, cam_id FROM kept WHERE feed = 'arrival'),
pairs AS (SELECT need.*, seen.cam_id IS NOT NULL AS arrived FROM need LEFT JOIN seen USING (ts, cam_id)),
status AS (SELECT ts, cube_id, count(*) FILTER (WHERE NOT arrived) AS remaining FROM pairs GROUP BY ts, cube_id)
SELECT 'unmatched' AS kind, ts, cube_id, NULL::VARCHAR AS cam_id, remaining FROM status WHERE remaining > 0
UNION ALL
SELECT DISTINCT 'missing', ts, NULL, cam_id, NULL::BIGINT FROM pairs WHERE NOT arrived;
