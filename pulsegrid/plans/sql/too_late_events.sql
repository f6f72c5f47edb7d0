-- Valid readings that arrived after all their windows expired (lag of 40 minutes or more).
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
SELECT kafka_partition, kafka_offset, broker_ts, device_id, event_ms, cpu_usage
FROM lagged WHERE lag_minutes >= 40
