-- Per arrival minute, the watermark after its last reading and its lag behind the minute's end.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), ordered AS (
    SELECT epoch_ms(broker_ts) - (epoch_ms(broker_ts) % 60000 + 60000) % 60000 AS minute_ms,
           max(event_ms) OVER (ORDER BY broker_ts, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM valid
), per AS (
    SELECT minute_ms, max(running) - 300001 AS watermark_ms FROM ordered GROUP BY minute_ms
)
SELECT make_timestamp(minute_ms * 1000) AS minute_start, watermark_ms, minute_ms + 60000 - watermark_ms AS lag_ms
FROM per
