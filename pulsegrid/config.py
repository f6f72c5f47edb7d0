"""Job parameters with the defaults of the CPU percentile job."""

from __future__ import annotations

import math
from dataclasses import dataclass

MINUTE_MS = 60_000


@dataclass(frozen=True)
class JobConfig:
    """Window shape, lateness rules and the quantile of the percentile job.

    Defaults: 30-minute windows sliding every minute, a 5-minute
    out-of-order bound, 5 more minutes of allowed lateness, the 0.95 quantile.
    A window fires once the greatest event time seen reaches its end plus the
    bound, and expires once it reaches its end plus bound plus lateness.
    """

    window_minutes: int = 30
    slide_minutes: int = 1
    out_of_order_minutes: int = 5
    allowed_lateness_minutes: int = 5
    quantile: float = 0.95

    def __post_init__(self):
        if self.window_minutes <= 0 or self.slide_minutes <= 0:
            raise ValueError("window and slide must be positive")
        if not 0.0 <= self.quantile <= 1.0:
            raise ValueError("quantile must lie in [0, 1]")
        if self.out_of_order_minutes < 0 or self.allowed_lateness_minutes < 0:
            raise ValueError("bounds must not be negative")

    @property
    def window_ms(self) -> int:
        return self.window_minutes * MINUTE_MS

    @property
    def slide_ms(self) -> int:
        return self.slide_minutes * MINUTE_MS

    @property
    def windows_per_event(self) -> int:
        """Windows holding each reading (when the size is a multiple of the slide)."""
        return self.window_minutes // self.slide_minutes

    @property
    def pane_ms(self) -> int:
        """Width of the panes that all share one set of windows: gcd(size, slide)."""
        return math.gcd(self.window_ms, self.slide_ms)

    @property
    def fire_delay_ms(self) -> int:
        """A window ending at E fires when M >= E + this."""
        return self.out_of_order_minutes * MINUTE_MS

    @property
    def expiry_delay_ms(self) -> int:
        """A window ending at E accepts readings while E + this > M."""
        return (self.out_of_order_minutes + self.allowed_lateness_minutes) * MINUTE_MS

    @property
    def watermark_offset_ms(self) -> int:
        """Watermark = M - this (the bound, minus one millisecond)."""
        return self.out_of_order_minutes * MINUTE_MS + 1


DEFAULT = JobConfig()
