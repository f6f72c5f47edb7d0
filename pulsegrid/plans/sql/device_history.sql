-- All resolved rows of device 'device-7', numbered newest first.
WITH ranked AS (
    SELECT device_id, window_end,
           arg_max(window_start, batch_id) AS window_start,
           arg_max(percentile95, (batch_id, percentile95)) FILTER (WHERE percentile95 IS NOT NULL) AS percentile95,
           arg_max(last_updated, (batch_id, last_updated)) AS last_updated
    FROM metric_log GROUP BY device_id, window_end
), resolved AS (
    SELECT device_id, window_start, window_end, percentile95, last_updated FROM ranked
)
SELECT device_id, window_start, window_end, percentile95,
       CAST(row_number() OVER (ORDER BY window_end DESC) AS INTEGER) AS recency
FROM resolved WHERE device_id = 'device-7'
