-- Backfilled window results merged over the resolved metric table; backfill rows win.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), trace AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY broker_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
        row_number() OVER (ORDER BY broker_ts, kafka_partition, kafka_offset) AS seq
    FROM valid
), pairs AS (
    SELECT device_id, (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e, cpu_usage, m, seq
    FROM trace, range(1, 31) t(j)
    WHERE m IS NULL OR (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 + 600000 > m
), fired AS (
    SELECT * FROM pairs WHERE e + 300000 <= (SELECT max(event_ms) FROM valid)
), backfill AS (
    SELECT device_id, e,
           list_sort(list(cpu_usage))[least(CAST(floor(0.95::DOUBLE * count(*)) AS BIGINT), count(*) - 1) + 1] AS percentile95
    FROM fired GROUP BY device_id, e
), resolved AS (
    SELECT device_id, arg_max(window_start, batch_id) AS window_start, window_end,
           arg_max(percentile95, (batch_id, percentile95)) FILTER (WHERE percentile95 IS NOT NULL) AS percentile95,
           arg_max(last_updated, (batch_id, last_updated)) AS last_updated
    FROM metric_log GROUP BY device_id, window_end
), fresh AS (
    SELECT device_id, make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
           percentile95, e
    FROM backfill
)
SELECT coalesce(f.device_id, s.device_id) AS device_id,
       CASE WHEN f.device_id IS NOT NULL THEN f.window_start ELSE s.window_start END AS window_start,
       coalesce(f.window_end, s.window_end) AS window_end,
       CASE WHEN f.device_id IS NOT NULL THEN f.percentile95 ELSE s.percentile95 END AS percentile95,
       CASE WHEN f.device_id IS NOT NULL THEN 'backfill' ELSE 'stored' END AS source
FROM fresh f FULL OUTER JOIN resolved s ON f.device_id = s.device_id AND f.e = epoch_ms(s.window_end)
