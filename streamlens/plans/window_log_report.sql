-- Per log file and window start: summed records, unweighted means, throughput.
SELECT log_file, window_start, SUM(records)::BIGINT AS records,
       AVG(avg_latency_ms) AS avg_latency, AVG(p50_ms) AS p50, AVG(p95_ms) AS p95, AVG(p99_ms) AS p99,
       SUM(records) / 5.0 AS throughput
FROM ({scan_window_log}) s
GROUP BY log_file, window_start
