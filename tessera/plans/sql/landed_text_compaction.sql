-- Valid landed lines of both feeds, numbered in time order within their hour.
WITH req_tok AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM request_lines),
arr_tok AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM arrival_lines),
timed AS (
  SELECT 'request' AS feed, * FROM req_tok
  WHERE len(tok) >= 4 AND regexp_full_match(tok[3], '[+-]?[0-9]+')
    AND TRY_CAST(tok[3] AS INTEGER) BETWEEN 0 AND len(tok) - 3
  UNION ALL
  SELECT 'arrival', * FROM arr_tok WHERE len(tok) >= 2),
valid AS (
  SELECT *, try_strptime(tok[1], '%Y-%m-%d%H:%M:%S') AT TIME ZONE 'UTC' AS ts FROM timed
  WHERE regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND NOT contains(line, chr(10)))
SELECT feed, date_trunc('hour', ts) AS hour,
       row_number() OVER (PARTITION BY feed, date_trunc('hour', ts)
                          ORDER BY ts, landed_at, path, line_no) AS file_line_no, line
FROM valid WHERE ts IS NOT NULL;
