-- Readings per device in each lateness class.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), trace AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY broker_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM valid
), lagged AS (
    SELECT *, CAST(floor(m / 60000) AS BIGINT) - CAST(floor(event_ms / 60000) AS BIGINT) AS lag_minutes
    FROM trace
), c AS (
    SELECT device_id,
           CASE WHEN lag_minutes IS NULL OR lag_minutes <= 5 THEN 'on_time'
                WHEN lag_minutes <= 10 THEN 'revising'
                WHEN lag_minutes <= 39 THEN 'partial'
                ELSE 'too_late' END AS class
    FROM lagged
)
SELECT device_id,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'revising') AS revising,
       count(*) FILTER (WHERE class = 'partial') AS partial,
       count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM c GROUP BY device_id
