-- Windows that lost late readings: the backfilled percentile and the one over all valid readings.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), trace AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY broker_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
        row_number() OVER (ORDER BY broker_ts, kafka_partition, kafka_offset) AS seq
    FROM valid
), pairs AS (
    SELECT device_id, (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e, cpu_usage, m, seq
    FROM trace, range(1, 31) t(j)
    WHERE m IS NULL OR (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 + 600000 > m
), fired AS (
    SELECT * FROM pairs WHERE e + 300000 <= (SELECT max(event_ms) FROM valid)
), backfill AS (
    SELECT device_id, e,
           list_sort(list(cpu_usage))[least(CAST(floor(0.95::DOUBLE * count(*)) AS BIGINT), count(*) - 1) + 1] AS percentile95
    FROM fired GROUP BY device_id, e
), missed AS (
    SELECT DISTINCT device_id, (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e
    FROM trace, range(1, 31) t(j)
    WHERE m IS NOT NULL AND (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 + 600000 <= m
), everything AS (
    SELECT v.device_id, (CAST(floor(v.event_ms / 60000) AS BIGINT) + j) * 60000 AS e, v.cpu_usage
    FROM valid v, range(1, 31) t(j)
), full_p AS (
    SELECT device_id, e,
           list_sort(list(cpu_usage))[least(CAST(floor(0.95::DOUBLE * count(*)) AS BIGINT), count(*) - 1) + 1] AS reconciled_p95
    FROM everything WHERE (device_id, e) IN (SELECT (device_id, e) FROM missed) GROUP BY device_id, e
)
SELECT mi.device_id, make_timestamp((mi.e - 1800000) * 1000) AS window_start, make_timestamp(mi.e * 1000) AS window_end,
       b.percentile95 AS stored_p95, fp.reconciled_p95
FROM missed mi
LEFT JOIN backfill b ON b.device_id = mi.device_id AND b.e = mi.e
LEFT JOIN full_p fp ON fp.device_id = mi.device_id AND fp.e = mi.e
