-- One row per distinct (kafka_partition, kafka_offset) of the archive.
SELECT DISTINCT ON (kafka_partition, kafka_offset)
       kafka_partition, kafka_offset, broker_ts, record_key, device_id, event_ms, cpu_usage
FROM reading_log
