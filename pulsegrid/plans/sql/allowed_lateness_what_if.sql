-- Readings partly or wholly lost, and missed (reading, window) pairs, per allowed lateness.
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM reading_log
), valid AS (
    SELECT * FROM rec
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), trace AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY broker_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM valid
), lagged AS (
    SELECT *, CAST(floor(m / 60000) AS BIGINT) - CAST(floor(event_ms / 60000) AS BIGINT) AS lag_minutes
    FROM trace
), settings AS (
    SELECT unnest([0, 5, 10, 15, 30, 60]) AS a
), per AS (
    SELECT a, CASE WHEN lag_minutes IS NULL THEN 0
                   ELSE least(greatest(lag_minutes - 5 - a, 0), 30) END AS missed
    FROM lagged, settings
)
SELECT CAST(a AS INTEGER) AS allowed_lateness_min,
       count(*) FILTER (WHERE missed BETWEEN 1 AND 29) AS partial,
       count(*) FILTER (WHERE missed >= 30) AS too_late,
       CAST(sum(missed) AS BIGINT) AS missed_pairs
FROM per GROUP BY a
