-- The greatest window_end of the metric table; no row when it is empty.
SELECT max(window_end) AS latest_window_end FROM metric_log HAVING max(window_end) IS NOT NULL
