-- Per captured run: windows, records, covered seconds, mean and peak throughput.
WITH r AS ({window_log_report}), s AS (
  SELECT log_file, COUNT(*) AS windows, SUM(records)::BIGINT AS records,
         ((epoch_ms(MAX(window_start)) - epoch_ms(MIN(window_start))) // 1000 + 5)::BIGINT AS span_s,
         MAX(throughput) AS peak_throughput, AVG(avg_latency) AS mean_avg_latency
  FROM r GROUP BY log_file)
SELECT log_file, windows, records, span_s, records / span_s AS mean_throughput, peak_throughput, mean_avg_latency FROM s
