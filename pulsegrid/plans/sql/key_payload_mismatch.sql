-- Records whose key and payload device id are both set and differ.
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, record_key, device_id
FROM reading_log
WHERE record_key IS NOT NULL AND device_id IS NOT NULL AND record_key <> device_id
