"""Physical plans: filters reach the Parquet scan and unused columns are not read."""


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_device_lookup_pushes_filter_into_scan(spark, data_root):
    from pulsegrid.plans import serving

    text = plan_text(serving.device_latest_metric(spark, f"{data_root}/sf0.001", "device-7"))
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,device-7)]" in text


def test_snapshot_pushes_window_filter(spark, data_root):
    from pulsegrid.plans import serving

    text = plan_text(serving.window_snapshot(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(window_end," in text


def test_percentiles_read_only_needed_columns(spark, data_root):
    from pulsegrid.plans import windows

    text = plan_text(windows.sliding_p95_approx(spark, f"{data_root}/sf0.001"))
    assert "record_key" not in text and "broker_ts" not in text


def test_top_n_is_a_distributed_top_k(spark, data_root):
    from pulsegrid.plans import serving

    text = plan_text(serving.top_devices_latest_window(spark, f"{data_root}/sf0.001", 10))
    assert "TakeOrderedAndProject" in text
