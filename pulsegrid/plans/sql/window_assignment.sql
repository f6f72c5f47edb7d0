-- Each valid reading placed into its thirty 30-minute windows sliding by one minute.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), w AS (
    SELECT kafka_partition, kafka_offset, device_id, (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e
    FROM valid, range(1, 31) t(j)
)
SELECT kafka_partition, kafka_offset, device_id,
       make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end
FROM w
