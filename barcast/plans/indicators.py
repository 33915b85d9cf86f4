"""One query per indicator family, computed from the latest version of the provider's weekly prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barcast.columns import KEYS, indicator_columns
from barcast.indicators import add_indicators
from barcast.operators.bars import get_current_bars
from barcast.sources.tables import read_table


def _compute_weekly_indicators(
    spark: SparkSession, data_dir: str, *indicators: str
) -> DataFrame:
    bars = get_current_bars(read_table(spark, data_dir, "weekly_bars"))
    return add_indicators(
        bars, indicators, columns=(*KEYS, *indicator_columns(indicators))
    )


def indicator_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-week simple moving average of the open."""
    return _compute_weekly_indicators(spark, data_dir, "SMA")


def indicator_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-week exponential moving average of the open."""
    return _compute_weekly_indicators(spark, data_dir, "EMA")


def indicator_wma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-week linearly weighted moving average of the open."""
    return _compute_weekly_indicators(spark, data_dir, "WMA")


def indicator_dema_tema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the double and triple exponential moving averages of the open, which lag less than a single EMA."""
    return _compute_weekly_indicators(spark, data_dir, "DEMA", "TEMA")


def indicator_trima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-week triangular moving average of the open."""
    return _compute_weekly_indicators(spark, data_dir, "TRIMA")


def indicator_kama(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaufman's adaptive moving average of the open, which tracks steady moves faster than choppy ones."""
    return _compute_weekly_indicators(spark, data_dir, "KAMA")


def indicator_t3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the T3 moving average of the open from six chained EMAs."""
    return _compute_weekly_indicators(spark, data_dir, "T3")


def indicator_bbands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 10-week SMA of the open."""
    return _compute_weekly_indicators(spark, data_dir, "BBANDS")


def indicator_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the midpoints of the 10-week range of opens and the 10-week high-low range."""
    return _compute_weekly_indicators(spark, data_dir, "MIDPOINT", "MIDPRICE")


def indicator_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parabolic SAR (stop and reverse), with an acceleration step of 0.02 and a maximum of 0.2."""
    return _compute_weekly_indicators(spark, data_dir, "SAR")


def indicator_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD of the open (12-week minus 26-week EMA), with its signal line and histogram."""
    return _compute_weekly_indicators(spark, data_dir, "MACD")


def indicator_willr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Williams %R: the close's position in the 10-week range, from 0 at the high to -100 at the low."""
    return _compute_weekly_indicators(spark, data_dir, "WILLR")


def indicator_apo_ppo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percentage price oscillators of the open (12-week minus 26-week SMA)."""
    return _compute_weekly_indicators(spark, data_dir, "APO", "PPO")


def indicator_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-week momentum of the open, and its rate of change as a percentage and a ratio."""
    return _compute_weekly_indicators(spark, data_dir, "MOM", "ROC", "ROCR")


def indicator_bop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance of power: each week's open-to-close change divided by its high-low range."""
    return _compute_weekly_indicators(spark, data_dir, "BOP")


def indicator_cmo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-week Chande momentum oscillator of the open, which ranges from -100 to 100."""
    return _compute_weekly_indicators(spark, data_dir, "CMO")


def indicator_aroon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Aroon up and down (the recency of the 10-week high and low) and the Aroon oscillator."""
    return _compute_weekly_indicators(spark, data_dir, "AROON", "AROONOSC")


def indicator_mfi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the money flow index: the share of 10-week money flow from weeks with a rising typical price."""
    return _compute_weekly_indicators(spark, data_dir, "MFI")


def indicator_trix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TRIX: the weekly percentage change in the triple-smoothed EMA of the open."""
    return _compute_weekly_indicators(spark, data_dir, "TRIX")


def indicator_ultosc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ultimate oscillator: a weighted average of buying pressure over 7, 14 and 28 weeks."""
    return _compute_weekly_indicators(spark, data_dir, "ULTOSC")


def indicator_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range, the 10-week average true range (ATR) and the ATR as a percentage of the close."""
    return _compute_weekly_indicators(spark, data_dir, "TRANGE", "ATR", "NATR")


def indicator_directional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-week directional movement indicators: +DM, -DM, +DI, -DI, DX and ADXR."""
    return _compute_weekly_indicators(
        spark, data_dir, "PLUS_DM", "MINUS_DM", "PLUS_DI", "MINUS_DI", "DX", "ADXR"
    )


def indicator_ad_adosc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulation/distribution line and its Chaikin oscillator (3-week minus 10-week EMA)."""
    return _compute_weekly_indicators(spark, data_dir, "AD", "ADOSC")


def indicator_obv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume: the running total of volume, signed by the direction of the close."""
    return _compute_weekly_indicators(spark, data_dir, "OBV")


def indicator_ht_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open's Hilbert transform dominant cycle period and its in-phase and quadrature components."""
    return _compute_weekly_indicators(spark, data_dir, "HT_DCPERIOD", "HT_PHASOR")


def indicator_mama(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MESA adaptive moving average (MAMA) of the open and its following average (FAMA)."""
    return _compute_weekly_indicators(spark, data_dir, "MAMA")


def indicator_ht_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hilbert transform trendline: the open averaged over its current dominant cycle."""
    return _compute_weekly_indicators(spark, data_dir, "HT_TRENDLINE")


def indicator_ht_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Hilbert transform dominant cycle phase, with its sine and lead sine."""
    return _compute_weekly_indicators(spark, data_dir, "HT_DCPHASE", "HT_SINE")


def indicator_ht_trendmode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the price is trending (1) or cycling (0)."""
    return _compute_weekly_indicators(spark, data_dir, "HT_TRENDMODE").withColumn(
        "ht_trendmode", col("ht_trendmode").cast("int")
    )
