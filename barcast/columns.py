"""Column names and order for the wide table: keys, prices, indicators and the target."""

from collections.abc import Iterable

KEYS = ("symbol", "ts")
OHLCV = ("open", "high", "low", "close", "volume")
PRICE_FEATURES = (*OHLCV, "dividend_amount")
TARGET = "adjusted_close"

# The provider's names for the weekly price series and for its only indicator with a 15-minute interval.
PRICE_SERIES = "stock"
INTRADAY_SERIES = "VWAP"

# The 46 indicator series, in wide table column order.
INDICATORS = tuple("""
    SMA EMA WMA DEMA TEMA TRIMA KAMA MAMA VWAP T3 MACD WILLR ADXR APO PPO MOM BOP CMO ROC ROCR
    AROON AROONOSC MFI TRIX ULTOSC DX MINUS_DI PLUS_DI MINUS_DM PLUS_DM BBANDS MIDPOINT MIDPRICE SAR
    TRANGE ATR NATR AD ADOSC OBV HT_TRENDLINE HT_SINE HT_TRENDMODE HT_DCPERIOD HT_DCPHASE HT_PHASOR
    """.split())

WEEKLY_INDICATORS = tuple(name for name in INDICATORS if name != INTRADAY_SERIES)

# The indicator subset used by the trend-following variant of the wide table.
TRENDING_INDICATORS = ("SMA", "EMA", "VWAP", "MACD", "AROON", "BBANDS", "AD", "OBV")

# Features excluded from the tree models because of their low feature importance.
WEAK_FEATURES = (
    "ht_dcphase",
    "ht_trendline",
    "aroonosc",
    "roc",
    "ppo",
    "macd_signal",
    "t3",
)

# Indicators with multiple outputs. All others have one column, the lowercased indicator name.
_MULTI_OUTPUT_COLUMNS = {
    "MAMA": ("mama", "fama"),
    "MACD": ("macd", "macd_signal", "macd_hist"),
    "AROON": ("aroon_up", "aroon_down"),
    "BBANDS": ("bb_upper", "bb_middle", "bb_lower"),
    "HT_SINE": ("ht_sine", "ht_lead_sine"),
    "HT_PHASOR": ("ht_inphase", "ht_quadrature"),
}


def indicator_columns(indicators: Iterable[str] = INDICATORS) -> tuple[str, ...]:
    """Return the output columns of the given indicators, preserving their order."""
    names = list(dict.fromkeys(indicators))
    unknown = [name for name in names if name not in INDICATORS]
    if unknown:
        raise ValueError(
            f"unknown indicators {unknown}; choose from {', '.join(INDICATORS)}"
        )
    return tuple(
        column
        for name in names
        for column in _MULTI_OUTPUT_COLUMNS.get(name, (name.lower(),))
    )


def wide_columns(indicators: Iterable[str] = INDICATORS) -> tuple[str, ...]:
    """Return the wide table columns for the given indicators, with the target last."""
    return (*KEYS, *PRICE_FEATURES, *indicator_columns(indicators), TARGET)


FEATURES = (*PRICE_FEATURES, *indicator_columns())
TREE_FEATURES = tuple(name for name in FEATURES if name not in WEAK_FEATURES)
