"""Name -> streaming job function (each runs its stream to completion over a tables folder)."""

from __future__ import annotations

from pulsegrid.streaming import changes, ingest, metrics, percentile_job

STREAM_JOBS = {
    "ingest_stream_decode": ingest.ingest_stream_decode,
    "metric_change_feed": changes.metric_change_feed,
    "cpu_p95_live_job": percentile_job.cpu_p95_live_job,
    "metric_stream_upsert": metrics.metric_stream_upsert,
    "stream_latest_per_device": metrics.stream_latest_per_device,
    "stream_top_devices": metrics.stream_top_devices,
    "dead_letter_stream": percentile_job.dead_letter_stream,
    "cpu_p95_stream_job": percentile_job.cpu_p95_stream_job,
    "cpu_p95_native_watermark": percentile_job.cpu_p95_native_watermark,
}
