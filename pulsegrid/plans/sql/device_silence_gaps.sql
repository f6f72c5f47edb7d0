-- Stretches of more than 5 minutes between a device's event times, or up to the latest of all devices.
WITH valid AS (
    SELECT DISTINCT device_id, event_ms FROM reading_log
    WHERE device_id IS NOT NULL AND event_ms IS NOT NULL AND cpu_usage IS NOT NULL
      AND NOT isnan(cpu_usage) AND isfinite(cpu_usage)
), pairs AS (
    SELECT device_id, event_ms AS last_ms,
           lead(event_ms) OVER (PARTITION BY device_id ORDER BY event_ms) AS next_ms
    FROM valid
), stretches AS (
    SELECT *, coalesce(next_ms, (SELECT max(event_ms) FROM valid)) - last_ms AS silent_ms FROM pairs
)
SELECT device_id, last_ms, next_ms, silent_ms / 60000.0::DOUBLE AS silent_minutes
FROM stretches WHERE silent_ms > 300000
