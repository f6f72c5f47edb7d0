-- Resolved metric rows whose window holds distinct dead-lettered readings of the same device.
WITH rec AS (
    SELECT * FROM late_payloads
), obj AS (
    SELECT *,
        coalesce(json_valid(record_value) AND regexp_matches(record_value, '^[ \t\r\n]*\{'), false) AS is_obj
    FROM rec
), f AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(record_value, '$.deviceId') END AS dkind,
        CASE WHEN is_obj THEN json_extract_string(record_value, '$.deviceId') END AS dtext,
        CASE WHEN is_obj THEN json_type(record_value, '$.timestamp') END AS tkind,
        CASE WHEN is_obj THEN json_extract_string(record_value, '$.timestamp') END AS ttext,
        CASE WHEN is_obj THEN json_type(record_value, '$.cpuUsage') END AS ukind,
        CASE WHEN is_obj THEN json_extract_string(record_value, '$.cpuUsage') END AS utext
    FROM obj
), g AS (
    SELECT *,
        CASE WHEN tkind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ttext AS BIGINT)
             WHEN tkind = 'VARCHAR' AND regexp_matches(ttext, '^-?[0-9]+$') THEN TRY_CAST(ttext AS BIGINT)
        END AS ts,
        CASE WHEN ukind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(utext AS DOUBLE)
             WHEN ukind = 'VARCHAR' AND regexp_matches(utext, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN TRY_CAST(utext AS DOUBLE)
        END AS u
    FROM f
), r AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'malformed'
             WHEN dkind IS DISTINCT FROM 'VARCHAR' THEN 'device'
             WHEN ts IS NULL THEN 'timestamp'
             WHEN u IS NULL OR isnan(u) OR NOT isfinite(u) THEN 'usage'
        END AS reason
    FROM g
), late AS (
    SELECT DISTINCT dtext AS device_id, ts AS event_ms, u AS cpu_usage FROM r WHERE reason IS NULL
), resolved AS (
    SELECT device_id, arg_max(window_start, batch_id) AS window_start, window_end,
           arg_max(percentile95, (batch_id, percentile95)) FILTER (WHERE percentile95 IS NOT NULL) AS percentile95,
           arg_max(last_updated, (batch_id, last_updated)) AS last_updated
    FROM metric_log GROUP BY device_id, window_end
)
SELECT s.device_id, s.window_end, any_value(s.percentile95) AS percentile95, count(*) AS dead_letters
FROM resolved s JOIN late l ON l.device_id = s.device_id
 AND l.event_ms >= epoch_ms(s.window_start) AND l.event_ms < epoch_ms(s.window_end)
GROUP BY s.device_id, s.window_end
