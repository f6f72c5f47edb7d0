-- Valid readings stamped more than 300000 ms ahead of their broker time.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
)
SELECT kafka_partition, kafka_offset, device_id, make_timestamp(event_ms * 1000) AS event_time, broker_ts,
       event_ms - epoch_ms(broker_ts) AS ahead_ms
FROM valid WHERE event_ms - epoch_ms(broker_ts) > 300000
