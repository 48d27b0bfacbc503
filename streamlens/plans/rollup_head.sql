-- The first five roll-up rows by window start, then log file.
SELECT * FROM ({window_log_report}) r ORDER BY window_start, log_file LIMIT 5
