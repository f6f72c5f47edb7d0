-- Exact sliding results whose window end is at least 5 minutes before the greatest valid event time.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), w AS (
    SELECT device_id, (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e, cpu_usage
    FROM valid, range(1, 31) t(j)
), p AS (
    SELECT device_id, e,
           list_sort(list(cpu_usage))[least(CAST(floor(0.95::DOUBLE * count(*)) AS BIGINT), count(*) - 1) + 1] AS percentile95
    FROM w GROUP BY device_id, e
)
SELECT device_id, make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end, percentile95
FROM p WHERE e + 300000 <= (SELECT max(event_ms) FROM valid)
