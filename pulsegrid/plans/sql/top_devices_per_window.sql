-- Top 10 devices by percentile for every window_end; ties by device id descending.
WITH ranked AS (
    SELECT device_id, window_end,
           arg_max(window_start, batch_id) AS window_start,
           arg_max(percentile95, (batch_id, percentile95)) FILTER (WHERE percentile95 IS NOT NULL) AS percentile95,
           arg_max(last_updated, (batch_id, last_updated)) AS last_updated
    FROM metric_log GROUP BY device_id, window_end
), resolved AS (
    SELECT device_id, window_start, window_end, percentile95, last_updated FROM ranked
), leaderboard AS (
    SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY percentile95 DESC, device_id DESC) AS INTEGER) AS rank,
           device_id, percentile95
    FROM resolved WHERE percentile95 IS NOT NULL
)
SELECT * FROM leaderboard WHERE rank <= 10
