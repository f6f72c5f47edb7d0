-- Valid readings, greatest event time and lag behind the leading partition, per source partition.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), per AS (
    SELECT kafka_partition, count(*) AS readings, max(event_ms) AS max_ms FROM valid GROUP BY kafka_partition
)
SELECT kafka_partition, readings, make_timestamp(max_ms * 1000) AS max_event_time,
       (SELECT max(max_ms) FROM per) - max_ms AS lag_ms
FROM per
