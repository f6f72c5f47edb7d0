-- Every archived record once, with 'valid' or the first failing check.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
)
SELECT kafka_partition, kafka_offset, broker_ts, device_id, event_ms,
       make_timestamp(event_ms * 1000) AS event_time, cpu_usage,
       CASE WHEN device_id IS NULL THEN 'device'
            WHEN event_ms IS NULL THEN 'time'
            WHEN cpu_usage IS NULL OR isnan(cpu_usage) OR NOT isfinite(cpu_usage) THEN 'usage'
            ELSE 'valid' END AS status
FROM rec
