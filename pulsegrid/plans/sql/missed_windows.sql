-- Readings per device and window that belonged to it but arrived after it expired.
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
), missed AS (
    SELECT device_id, (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e
    FROM lagged, range(1, 31) t(j)
    WHERE m IS NOT NULL AND (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 + 600000 <= m
)
SELECT device_id, make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count(*) AS missed
FROM missed GROUP BY device_id, e
