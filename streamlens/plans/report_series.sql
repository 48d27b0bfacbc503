-- The four report charts as one long table.
WITH r AS ({window_log_report}), x AS (SELECT *, epoch_ms(window_start) / 1000.0 AS xs FROM r)
SELECT 'latency_percentiles' AS chart, 'p50' AS series, log_file, window_start, xs AS x, p50 AS y FROM x
UNION ALL SELECT 'latency_percentiles', 'p95', log_file, window_start, xs, p95 FROM x
UNION ALL SELECT 'latency_percentiles', 'p99', log_file, window_start, xs, p99 FROM x
UNION ALL SELECT 'throughput', 'throughput', log_file, window_start, xs, throughput FROM x
UNION ALL SELECT 'avg_latency', 'avg_latency', log_file, window_start, xs, avg_latency FROM x
UNION ALL SELECT 'throughput_vs_latency', 'scatter', log_file, window_start, throughput, avg_latency FROM x
