-- Rows behind the two-feed clock by the 25-minute retention, per feed and hour.
WITH rows AS (
  SELECT DISTINCT 'request' AS feed, seq, ts FROM frame_requests
  UNION ALL SELECT DISTINCT 'arrival', seq, ts FROM tile_arrivals),
c AS (SELECT *, max(CASE WHEN feed = 'request' THEN ts END) OVER w AS mr,
                max(CASE WHEN feed = 'arrival' THEN ts END) OVER w AS ma
      FROM rows WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT *, CASE WHEN mr IS NULL OR ma IS NULL THEN NULL ELSE least(mr, ma) END AS clock FROM c)
SELECT feed, (date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS hour, count(*) AS late_rows, max(floor((epoch_us(clock) - epoch_us(ts)) / 1000000.0)::BIGINT) AS max_behind_seconds
FROM k WHERE ts + INTERVAL 25 MINUTE <= clock GROUP BY ALL;
