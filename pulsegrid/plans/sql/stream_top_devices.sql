-- The leaderboard after streaming the whole revision log: top 10 at the latest window_end.
WITH ranked AS (
    SELECT device_id, window_end,
           arg_max(window_start, batch_id) AS window_start,
           arg_max(percentile95, (batch_id, percentile95)) FILTER (WHERE percentile95 IS NOT NULL) AS percentile95,
           arg_max(last_updated, (batch_id, last_updated)) AS last_updated
    FROM metric_log GROUP BY device_id, window_end
), resolved AS (
    SELECT device_id, window_start, window_end, percentile95, last_updated FROM ranked
), latest AS (
    SELECT * FROM resolved
    WHERE window_end = (SELECT max(window_end) FROM resolved) AND percentile95 IS NOT NULL
), leaderboard AS (
    SELECT CAST(row_number() OVER (ORDER BY percentile95 DESC, device_id DESC) AS INTEGER) AS rank, *
    FROM latest
)
SELECT rank, device_id, window_start, window_end, percentile95, last_updated FROM leaderboard WHERE rank <= 10
