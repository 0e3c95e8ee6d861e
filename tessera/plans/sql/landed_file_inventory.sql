-- Per landed file: lines, invalid lines, frame-time span, landing time and earlier identical file.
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
  SELECT 'request' AS feed, path, line_no, line, landed_at, pts AS ts, reason FROM req_checked
  UNION ALL
  SELECT 'arrival', path, line_no, line, landed_at, pts, reason FROM arr_checked),
files AS (
  SELECT feed, path, count(*) AS lines, count(reason) AS invalid,
         min(ts) FILTER (WHERE reason IS NULL) AS min_ts, max(ts) FILTER (WHERE reason IS NULL) AS max_ts,
         max(landed_at) AS landed_at,
         string_agg(line_no::VARCHAR || ':' || line, chr(1) ORDER BY line_no) AS content
  FROM lines GROUP BY feed, path),
firsts AS (
  SELECT f.*, first_value(path) OVER w AS first_path, first_value(landed_at) OVER w AS first_landed
  FROM files f WINDOW w AS (PARTITION BY feed, content ORDER BY landed_at, path))
SELECT feed, path, lines, invalid, min_ts, max_ts, landed_at,
       CASE WHEN first_path <> path AND first_landed < landed_at THEN first_path END AS duplicate_of
FROM firsts;
