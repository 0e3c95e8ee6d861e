-- Valid arrival lines as typed rows.
WITH arr_tok AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM arrival_lines),
arr_checked AS (
  SELECT *, CASE WHEN len(tok) < 2 THEN 'tokens' WHEN pts IS NULL THEN 'time' END AS reason
  FROM (SELECT *, CASE WHEN regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
                      THEN try_strptime(tok[1], '%Y-%m-%d%H:%M:%S') AT TIME ZONE 'UTC' END AS pts FROM arr_tok)),
arr_valid AS (
  SELECT path, line_no, line, landed_at, pts AS ts, tok[2] AS cam_id FROM arr_checked WHERE reason IS NULL)
SELECT path, line_no, ts, cam_id, landed_at FROM arr_valid;
