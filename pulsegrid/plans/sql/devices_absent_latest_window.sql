-- Devices whose newest resolved row is older than the latest window_end.
WITH ranked AS (
    SELECT device_id, window_end,
           arg_max(window_start, batch_id) AS window_start,
           arg_max(percentile95, (batch_id, percentile95)) FILTER (WHERE percentile95 IS NOT NULL) AS percentile95,
           arg_max(last_updated, (batch_id, last_updated)) AS last_updated
    FROM metric_log GROUP BY device_id, window_end
), resolved AS (
    SELECT device_id, window_start, window_end, percentile95, last_updated FROM ranked
), newest AS (
    SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY window_end DESC) = 1
)
SELECT device_id, window_end AS last_window_end, percentile95
FROM newest WHERE window_end < (SELECT max(window_end) FROM resolved)
