-- Readings, minutes holding a reading, and their share of the 30 minutes, per device and sliding window.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), w AS (
    SELECT device_id, CAST(floor(event_ms / 60000) AS BIGINT) AS minute,
           (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e
    FROM valid, range(1, 31) t(j)
)
SELECT device_id, make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count(*) AS readings, CAST(count(DISTINCT minute) AS INTEGER) AS minutes_with_data,
       count(DISTINCT minute) / 30.0 AS coverage
FROM w GROUP BY device_id, e
