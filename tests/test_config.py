"""Job parameters: defaults, derived values and validation."""

import pytest

from pulsegrid.config import DEFAULT, JobConfig


def test_defaults():
    assert (DEFAULT.window_ms, DEFAULT.slide_ms, DEFAULT.windows_per_event) == (1_800_000, 60_000, 30)
    assert (DEFAULT.fire_delay_ms, DEFAULT.expiry_delay_ms) == (300_000, 600_000)
    assert DEFAULT.watermark_offset_ms == 300_001
    assert DEFAULT.pane_ms == 60_000


def test_uneven_window_and_slide_use_gcd_panes():
    cfg = JobConfig(window_minutes=7, slide_minutes=3)
    assert cfg.pane_ms == 60_000
    assert JobConfig(window_minutes=10, slide_minutes=4).pane_ms == 120_000


@pytest.mark.parametrize(
    "kwargs",
    [
        {"window_minutes": 0},
        {"slide_minutes": -1},
        {"quantile": 1.5},
        {"quantile": -0.1},
        {"out_of_order_minutes": -1},
        {"allowed_lateness_minutes": -5},
    ],
)
def test_invalid_settings_are_rejected(kwargs):
    with pytest.raises(ValueError):
        JobConfig(**kwargs)
