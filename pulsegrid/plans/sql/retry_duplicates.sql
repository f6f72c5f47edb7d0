-- Readings (device, event time, usage) that occur in two or more records.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
)
SELECT device_id, event_ms, cpu_usage, count(*) AS copies,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM valid GROUP BY device_id, event_ms, cpu_usage HAVING count(*) >= 2
