-- Event-time disorder of each feed in delivery order.
WITH rows AS (
  SELECT DISTINCT 'request' AS feed, seq, ts FROM frame_requests
  UNION ALL SELECT DISTINCT 'arrival', seq, ts FROM tile_arrivals),
l AS (SELECT feed, greatest(coalesce(floor((epoch_us(max(ts) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts)) / 1000000.0)::BIGINT, 0), 0) AS lag FROM rows),
r AS (SELECT feed, lag, row_number() OVER (PARTITION BY feed ORDER BY lag) AS rn, count(*) OVER (PARTITION BY feed) AS n FROM l)
SELECT feed, max(n) AS rows, count(*) FILTER (WHERE lag > 0) AS disordered,
       max(lag) FILTER (WHERE rn = ceil(0.5 * n)) AS p50, max(lag) FILTER (WHERE rn = ceil(0.99 * n)) AS p99,
       max(lag) FILTER (WHERE rn = ceil(0.999 * n)) AS p999, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag >= 1500) AS over_ttl
FROM r GROUP BY feed;
