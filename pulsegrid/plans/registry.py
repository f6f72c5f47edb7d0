"""Name -> job function for the batch jobs, used by the command line and tests."""

from __future__ import annotations

from pulsegrid.plans import backfill, ingest, lateness, serving, windows

BATCH_JOBS = {
    "decode_payloads": ingest.decode_payloads,
    "quarantine_payloads": ingest.quarantine_payloads,
    "validate_readings": ingest.validate_readings,
    "dedupe_redeliveries": ingest.dedupe_redeliveries,
    "encode_events_json": ingest.encode_events_json,
    "dead_letter_decode": ingest.dead_letter_decode,
    "dedupe_dead_letters": ingest.dedupe_dead_letters,
    "key_payload_mismatch": ingest.key_payload_mismatch,
    "partition_event_time_frontier": ingest.partition_event_time_frontier,
    "future_clock_readings": ingest.future_clock_readings,
    "retry_duplicates": ingest.retry_duplicates,
    "device_silence_gaps": ingest.device_silence_gaps,
    "cpu_p95_backfill": backfill.cpu_p95_backfill,
    "stored_metrics_audit": backfill.stored_metrics_audit,
    "stream_job_lag_report": lateness.stream_job_lag_report,
    "backfill_merge_metrics": backfill.backfill_merge_metrics,
    "watermark_trace": lateness.watermark_trace,
    "classify_lateness": lateness.classify_lateness,
    "too_late_events": lateness.too_late_events,
    "dead_letter_records": lateness.dead_letter_records,
    "window_revisions": backfill.window_revisions,
    "missed_windows": lateness.missed_windows,
    "lateness_profile": lateness.lateness_profile,
    "reconcile_late": backfill.reconcile_late,
    "dead_letter_affected_metrics": backfill.dead_letter_affected_metrics,
    "api_error_rate": serving.api_error_rate,
    "watermark_lag_by_minute": lateness.watermark_lag_by_minute,
    "devices_absent_latest_window": serving.devices_absent_latest_window,
    "metrics_json_export": serving.metrics_json_export,
    "api_request_answers": serving.api_request_answers,
    "allowed_lateness_what_if": lateness.allowed_lateness_what_if,
    "metric_upsert_resolve": serving.metric_upsert_resolve,
    "device_latest_metric": serving.device_latest_metric,
    "latest_per_device": serving.latest_per_device,
    "latest_window_end": serving.latest_window_end,
    "window_snapshot": serving.window_snapshot,
    "latest_window_rows": serving.latest_window_rows,
    "top_devices_latest_window": serving.top_devices_latest_window,
    "top_devices_per_window": serving.top_devices_per_window,
    "device_history": serving.device_history,
    "window_assignment": windows.window_assignment,
    "sliding_p95_exact": windows.sliding_p95_exact,
    "sliding_p95_approx": windows.sliding_p95_approx,
    "sliding_quantile": windows.sliding_quantile,
    "minute_pane_sketches": windows.minute_pane_sketches,
    "fired_windows": windows.fired_windows,
    "latest_fired_top_devices": windows.latest_fired_top_devices,
    "top_devices_every_window": windows.top_devices_every_window,
    "window_coverage": windows.window_coverage,
}
