-- Typed window-stat fields of every matching log line (times read as UTC).
WITH m AS (
  SELECT log_file, line_no,
         regexp_extract(line, 'window_start=(.*?), window_end=(.*?), records=(\d+), avg_latency_ms=(.*?), p50_ms=(\d+), p95_ms=(\d+), p99_ms=(\d+)',
                        ['s', 'e', 'r', 'a', 'x', 'y', 'z']) AS g
  FROM window_log_lines
  WHERE regexp_matches(line, 'window_start=(.*?), window_end=(.*?), records=(\d+), avg_latency_ms=(.*?), p50_ms=(\d+), p95_ms=(\d+), p99_ms=(\d+)')
), t AS (
  SELECT log_file, line_no,
         timezone('UTC', try_strptime(g.s, '%Y-%m-%d %H:%M:%S')) AS window_start,
         timezone('UTC', try_strptime(g.e, '%Y-%m-%d %H:%M:%S')) AS window_end,
         TRY_CAST(g.r AS BIGINT) AS records,
         CASE WHEN regexp_full_match(g.a, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(g.a AS DOUBLE) END AS avg_latency_ms,
         TRY_CAST(g.x AS BIGINT) AS p50_ms, TRY_CAST(g.y AS BIGINT) AS p95_ms, TRY_CAST(g.z AS BIGINT) AS p99_ms
  FROM m
)
SELECT * FROM t
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND records IS NOT NULL
  AND avg_latency_ms IS NOT NULL AND p50_ms IS NOT NULL AND p95_ms IS NOT NULL AND p99_ms IS NOT NULL
