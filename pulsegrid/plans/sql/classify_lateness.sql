-- Lateness class of each valid reading and the windows it joined and revised.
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
)
SELECT kafka_partition, kafka_offset, device_id, lag_minutes,
       CASE WHEN lag_minutes IS NULL OR lag_minutes <= 5 THEN 'on_time'
            WHEN lag_minutes <= 10 THEN 'revising'
            WHEN lag_minutes <= 39 THEN 'partial'
            ELSE 'too_late' END AS class,
       CAST(CASE WHEN lag_minutes IS NULL THEN 30
                 ELSE 30 - least(greatest(lag_minutes - 10, 0), 30) END AS INTEGER) AS windows_joined,
       CAST(CASE WHEN lag_minutes IS NULL THEN 0
                 ELSE greatest(least(lag_minutes - 5, 30) - greatest(lag_minutes - 9, 1) + 1, 0) END AS INTEGER) AS windows_revised
FROM lagged
