-- Completed requests of the landed text feeds (no expiry).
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
firsts AS (
  SELECT * FROM req_valid
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id, line ORDER BY landed_at, path, line_no) = 1),
latest AS (
  SELECT * FROM firsts
  QUALIFY row_number() OVER (PARTITION BY ts, cube_id ORDER BY landed_at DESC, path DESC, line_no DESC) = 1),
seen AS (SELECT DISTINCT ts, cam_id FROM arr_valid),
need AS (SELECT DISTINCT ts, cube_id, unnest(cameras) AS cam_id FROM latest),
pairs AS (SELECT need.*, seen.cam_id IS NOT NULL AS arrived FROM need LEFT JOIN seen USING (ts, cam_id)),
status AS (
  SELECT l.ts, l.cube_id, l.cameras, count(p.cam_id) AS required,
         count(p.cam_id) - count(p.cam_id) FILTER (WHERE p.arrived) AS remaining
  FROM latest l LEFT JOIN pairs p ON p.ts = l.ts AND p.cube_id = l.cube_id
  GROUP BY l.ts, l.cube_id, l.cameras)
SELECT ts, cube_id, cameras, required, cameras[-1] AS last_cam FROM status WHERE required > 0 AND remaining = 0;
