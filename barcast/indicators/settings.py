"""Indicator parameters."""

from dataclasses import dataclass

# Tolerance for price comparisons, so floating-point error does not determine a bar's direction.
EPSILON = 1e-9


@dataclass(frozen=True)
class Settings:
    """Indicator settings. Periods are in bars, not calendar weeks. The saved models expect the defaults."""

    period: int = 10
    source: str = "open"
    fast_period: int = 12
    slow_period: int = 26
    signal_period: int = 9
    band_deviations: float = 2.0
    t3_factor: float = 0.7
    kama_periods: tuple[int, int] = (2, 30)
    mama_limits: tuple[float, float] = (0.5, 0.05)
    ultosc_periods: tuple[int, int, int] = (7, 14, 28)
    adosc_periods: tuple[int, int] = (3, 10)
    sar_step: float = 0.02
    sar_limit: float = 0.2

    def __post_init__(self) -> None:
        scalar_periods = (
            self.period,
            self.fast_period,
            self.slow_period,
            self.signal_period,
        )
        if (
            min(
                *scalar_periods,
                *self.kama_periods,
                *self.ultosc_periods,
                *self.adosc_periods
            )
            < 1
        ):
            raise ValueError("every period must be at least one bar")
        if self.fast_period > self.slow_period:
            raise ValueError("the fast period must not be longer than the slow one")
