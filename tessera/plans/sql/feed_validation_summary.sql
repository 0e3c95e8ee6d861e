-- Line counts per feed, file and reason ('valid' for valid lines).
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
  SELECT path, line_no, line, landed_at, pts AS ts, tok[2] AS cam_id FROM arr_checked WHERE reason IS NULL)
SELECT 'request' AS feed, path, coalesce(reason, 'valid') AS reason, count(*) AS lines FROM req_checked GROUP BY ALL
UNION ALL
SELECT 'arrival', path, coalesce(reason, 'valid'), count(*) FROM arr_checked GROUP BY ALL;
