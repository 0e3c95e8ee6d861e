-- Lines, valid lines and digest of all landed text per feed and hour of landing.
WITH landed AS (SELECT 'request' AS feed, * FROM request_lines UNION ALL SELECT 'arrival', * FROM arrival_lines),
tokens AS (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS tok FROM landed),
checked AS (SELECT *, len(tok) >= CASE feed WHEN 'request' THEN 4 ELSE 2 END
    AND regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(tok[1], '%Y-%m-%d%H:%M:%S') IS NOT NULL
    AND (feed = 'arrival' OR (regexp_full_match(tok[3], '[+-]?[0-9]+')
         AND coalesce(TRY_CAST(tok[3] AS INTEGER) BETWEEN 0 AND len(tok) - 3, false))) AS ok FROM tokens)
SELECT feed, date_trunc('hour', landed_at) AS hour, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid,
    sha256(string_agg(line || chr(10), '' ORDER BY landed_at, path, line_no)) AS sha256
FROM checked GROUP BY ALL
