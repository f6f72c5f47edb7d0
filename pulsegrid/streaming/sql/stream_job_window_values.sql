-- Final window values of the streaming percentile job over the input topic
-- (every column of its metric table except the wall-clock last_updated).
WITH rec AS (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM payload_log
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
), valid AS (
    SELECT kafka_partition, kafka_offset, broker_ts, dtext AS device_id, ts AS event_ms, u AS cpu_usage
    FROM r WHERE reason IS NULL
), trace AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY broker_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM valid
), pairs AS (
    SELECT device_id, (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 AS e, cpu_usage
    FROM trace, range(1, 31) t(j)
    WHERE m IS NULL OR (CAST(floor(event_ms / 60000) AS BIGINT) + j) * 60000 + 600000 > m
), fired AS (
    SELECT * FROM pairs WHERE e + 300000 <= (SELECT max(event_ms) FROM valid)
)
SELECT device_id, make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       list_sort(list(cpu_usage))[least(CAST(floor(0.95::DOUBLE * count(*)) AS BIGINT), count(*) - 1) + 1] AS percentile95
FROM fired GROUP BY device_id, e
