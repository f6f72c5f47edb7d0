-- Requests, 404s and other errors (400, 405) per UTC hour of arrival.
WITH resolved AS (
    SELECT device_id, arg_max(window_start, batch_id) AS window_start, window_end,
           arg_max(percentile95, (batch_id, percentile95)) FILTER (WHERE percentile95 IS NOT NULL) AS percentile95,
           arg_max(last_updated, (batch_id, last_updated)) AS last_updated
    FROM metric_log GROUP BY device_id, window_end
), req AS (
    SELECT DISTINCT ON (request_id) * FROM api_requests
), parsed AS (
    SELECT request_id, received_at, http_method, split_part(request_path, '?', 1) AS path FROM req
), routed AS (
    SELECT *,
        CASE WHEN regexp_full_match(path, '/metrics/devices/[^/]+') THEN 'device'
             WHEN regexp_full_match(path, '/metrics/top/[0-9]+') THEN 'top' END AS route,
        CASE WHEN regexp_full_match(path, '/metrics/devices/[^/]+')
             THEN url_decode(regexp_extract(path, '^/metrics/devices/([^/]+)$', 1)) END AS device_key,
        ltrim(regexp_extract(path, '^/metrics/top/([0-9]+)$', 1), '0') AS digits
    FROM parsed
), sized AS (
    SELECT *,
        length(digits) > 10 OR (length(digits) = 10 AND digits > '2147483647') AS too_big,
        CASE WHEN digits = '' THEN 0 WHEN length(digits) <= 10 THEN CAST(digits AS BIGINT) END AS top_n
    FROM routed
), newest AS (
    SELECT * FROM resolved QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY window_end DESC) = 1
), status AS (
    SELECT s.*, n.device_id AS found_device, n.window_end AS found_end, n.percentile95 AS found_p95,
        CAST(CASE WHEN route IS NULL THEN 404
             WHEN http_method = 'POST' THEN 405
             WHEN route = 'device' THEN CASE WHEN n.device_id IS NOT NULL THEN 200 ELSE 404 END
             WHEN too_big THEN 400
             ELSE 200 END AS INTEGER) AS status
    FROM sized s LEFT JOIN newest n ON s.route = 'device' AND n.device_id = s.device_key
), hours AS (
    SELECT epoch_ms(received_at) - (epoch_ms(received_at) % 3600000 + 3600000) % 3600000 AS hour_ms, status FROM status
)
SELECT make_timestamp(hour_ms * 1000) AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE status = 404) AS not_found,
       count(*) FILTER (WHERE status IN (400, 405)) AS other_errors,
       (count(*) FILTER (WHERE status = 404) + count(*) FILTER (WHERE status IN (400, 405)))::DOUBLE / count(*) AS error_share
FROM hours GROUP BY hour_ms
