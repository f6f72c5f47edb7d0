-- Every emission of each fired window: the firing over pre-fire readings, then one per late joined reading.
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
), moments AS (
    SELECT device_id, e, max(seq) AS moment FROM fired WHERE m IS NULL OR m < e + 300000 GROUP BY device_id, e
    UNION ALL
    SELECT device_id, e, seq AS moment FROM fired WHERE m >= e + 300000
), vals AS (
    SELECT mo.device_id, mo.e, mo.moment, list_sort(list(f.cpu_usage)) AS vs
    FROM moments mo JOIN fired f ON f.device_id = mo.device_id AND f.e = mo.e AND f.seq <= mo.moment
    GROUP BY mo.device_id, mo.e, mo.moment
)
SELECT device_id, make_timestamp((e - 1800000) * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       CAST(row_number() OVER (PARTITION BY device_id, e ORDER BY moment) AS INTEGER) AS emission,
       vs[least(CAST(floor(0.95::DOUBLE * len(vs)) AS BIGINT), len(vs) - 1) + 1] AS percentile95
FROM vals
