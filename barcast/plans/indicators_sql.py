"""DuckDB SQL equivalents of the queries in `indicators`.

Each definition reads a relation `bars` whose column `n` is the 1-based row number within each symbol.
"""

CURRENT_PRICES = """
    FROM weekly_bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY bar_id DESC) = 1"""

HAS_ALL_PRICES = "open + high + low + close + volume IS NOT NULL"
USABLE_BARS = f"FROM ({CURRENT_PRICES}) WHERE {HAS_ALL_PRICES}"

_HISTORY_WINDOW = "PARTITION BY symbol ORDER BY ts"


def build_indicator_query(
    *definitions: str, bars: str = USABLE_BARS, keep: str = "symbol, ts"
) -> str:
    """Build SQL that selects the `keep` columns from the `bars` query and joins each definition's output."""
    joins = " ".join(
        f"JOIN ({definition}) USING (symbol, ts)" for definition in definitions
    )
    return f"""
        WITH bars AS MATERIALIZED (
            SELECT *, row_number() OVER history AS n, lag(open) OVER history AS last_open,
                lag(high) OVER history AS last_high, lag(low) OVER history AS last_low,
                lag(close) OVER history AS last_close
            FROM ({bars}) WINDOW history AS ({_HISTORY_WINDOW}))
        FROM (SELECT {keep} FROM bars) {joins}"""


def _last(window_size: int | str) -> str:
    preceding = window_size - 1 if isinstance(window_size, int) else window_size
    return f"OVER ({_HISTORY_WINDOW} ROWS {preceding} PRECEDING)"


def _lag(expr: str, bars: int = 1) -> str:
    return f"lag({expr}, {bars}) OVER ({_HISTORY_WINDOW})"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"if({denominator} = 0, 0, ({numerator}) / ({denominator}))"


def _weighted_average(expr: str, *weights: int) -> str:
    return f"({' + '.join(f'{w} * {_lag(expr, offset)}' for offset, w in enumerate(weights))}) / {sum(weights)}"


def _exponential_smoothing(
    relation: str, alias: str, expr: str, period: int, alpha: str
) -> str:
    """Build SQL that adds column `alias` to `relation`: `expr` exponentially smoothed with factor `alpha`.

    The average is seeded with the mean of the first `period` non-null values.
    """
    return f"""(
        SELECT * EXCLUDE (seen), CASE WHEN len(seen) >= {period} THEN list_reduce(
            [list_avg(seen[:{period}])] || seen[{period + 1}:], lambda e, y: e + {alpha} * (y - e)) END AS {alias}
        FROM (SELECT *, list({expr}) FILTER ({expr} IS NOT NULL) {_last("UNBOUNDED")} AS seen FROM {relation}))"""


def _ema(relation: str, alias: str, expr: str, period: int = 10) -> str:
    return _exponential_smoothing(relation, alias, expr, period, f"2 / {period + 1}")


def _wilder(relation: str, alias: str, expr: str) -> str:
    return _exponential_smoothing(relation, alias, expr, 10, "1 / 10")


def _ema_chain(length: int) -> str:
    return (
        _ema("bars", "e1", "open")
        if length == 1
        else _ema(_ema_chain(length - 1), f"e{length}", f"e{length - 1}")
    )


def _adaptive_smoothing(relation: str, alias: str, expr: str, alpha: str) -> str:
    """Build SQL that adds column `alias` to `relation`: `expr` smoothed with the per-row factor `alpha`.

    The average is seeded with the first value.
    """
    return f"""(
        SELECT *, list_reduce(
            list([{expr}, {alpha}]) {_last("UNBOUNDED")}, lambda a, b: [a[1] + b[2] * (b[1] - a[1]), 0])[1] AS {alias}
        FROM {relation})"""


_TRUE_RANGE = "if(n > 1, greatest(high, last_close) - least(low, last_close), NULL)"

_SMA = f"SELECT symbol, ts, if(n > 9, avg(open) {_last(10)}, NULL) AS sma FROM bars"
_EMA = f"SELECT symbol, ts, e1 AS ema FROM {_ema_chain(1)}"
_WMA = f"SELECT symbol, ts, {_weighted_average('open', *range(10, 0, -1))} AS wma FROM bars"
_TRIMA = f"SELECT symbol, ts, {_weighted_average('open', 1, 2, 3, 4, 5, 5, 4, 3, 2, 1)} AS trima FROM bars"
_DEMA_TEMA = f"SELECT symbol, ts, 2 * e1 - e2 AS dema, 3 * e1 - 3 * e2 + e3 AS tema FROM {_ema_chain(3)}"
_T3 = f"SELECT symbol, ts, -0.343 * e6 + 2.499 * e5 - 6.069 * e4 + 4.913 * e3 AS t3 FROM {_ema_chain(6)}"
_TRIX = f"""
    SELECT symbol, ts, {_safe_divide("100 * (e3 - p)", "p")} AS trix
    FROM (SELECT *, {_lag("e3")} AS p FROM {_ema_chain(3)})"""

_EFFICIENCY = f"""(
    SELECT *, sum(abs(open - last_open)) {_last(10)} AS path, abs(open - {_lag("open", 10)}) AS net,
        if(path = 0, 1, net / path) AS r
    FROM bars QUALIFY n >= 10)"""
_KAMA = f"""
    SELECT symbol, ts, if(bars.n > 10, average, NULL) AS kama
    FROM bars LEFT JOIN {_adaptive_smoothing(_EFFICIENCY, "average", "open", "(r * (2 / 3 - 2 / 31) + 2 / 31) ** 2")}
    USING (symbol, ts)"""

_BBANDS = f"""
    SELECT symbol, ts, middle + 2 * deviation AS bb_upper, middle AS bb_middle, middle - 2 * deviation AS bb_lower
    FROM (
        SELECT *, if(n > 9, avg(open) {_last(10)}, NULL) AS middle, stddev_pop(open) {_last(10)} AS deviation
        FROM bars)"""

_MIDPOINTS = f"""
    SELECT symbol, ts, if(n > 9, (max(open) {_last(10)} + min(open) {_last(10)}) / 2, NULL) AS midpoint,
        if(n > 9, (max(high) {_last(10)} + min(low) {_last(10)}) / 2, NULL) AS midprice
    FROM bars"""

_SAR = """
    WITH RECURSIVE walk AS (
        SELECT symbol, 1::BIGINT AS n, is_long, if(is_long, last_low, last_high) AS s,
            if(is_long, high, low) AS e, 0.02::DOUBLE AS a, NULL::DOUBLE AS sar
        FROM (SELECT *, last_low - low < greatest(high - last_high, 0) + 1e-9 AS is_long FROM bars WHERE n = 2)
        UNION ALL
        SELECT symbol, n, now_long,
            if(now_long, least(moved, low, last_low), greatest(moved, high, last_high)), new_e, new_a, stop
        FROM (
            SELECT b.*, if(is_long, low < s + 1e-9, high > s - 1e-9) AS turns, is_long != turns AS now_long,
                if(is_long, high >= e + 1e-9, low <= e - 1e-9) AS extends,
                CASE WHEN NOT turns THEN s WHEN is_long THEN greatest(e, high) ELSE least(e, low) END AS stop,
                if(turns OR extends, if(now_long, high, low), e) AS new_e,
                CASE WHEN turns THEN 0.02 WHEN extends THEN least(a + 0.02, 0.2) ELSE a END AS new_a,
                stop + new_a * (new_e - stop) AS moved
            FROM walk JOIN bars b ON b.symbol = walk.symbol AND b.n = walk.n + 1))
    SELECT symbol, ts, sar FROM bars LEFT JOIN walk USING (symbol, n)"""

_MACD = f"""
    SELECT symbol, ts, if(n > 33, fast - slow, NULL) AS macd, macd_signal, macd - macd_signal AS macd_hist
    FROM {_ema(_ema(_ema("bars", "fast", "open", 12), "slow", "open", 26), "macd_signal", "fast - slow", 9)}"""

_WILLR = f"""
    SELECT symbol, ts, if(n > 9, {_safe_divide("-100 * (h - close)", "h - l")}, NULL) AS willr
    FROM (SELECT *, max(high) {_last(10)} AS h, min(low) {_last(10)} AS l FROM bars)"""

_APO_PPO = f"""
    SELECT symbol, ts, if(n > 25, f - s, NULL) AS apo, if(n > 25, {_safe_divide("100 * (f - s)", "s")}, NULL) AS ppo
    FROM (SELECT *, avg(open) {_last(12)} AS f, avg(open) {_last(26)} AS s FROM bars)"""

_MOMENTUM = f"""
    SELECT symbol, ts, open - p AS mom, {_safe_divide("100 * (open - p)", "p")} AS roc, {_safe_divide("open", "p")} AS rocr
    FROM (SELECT *, {_lag("open", 10)} AS p FROM bars)"""

_BOP = (
    f"SELECT symbol, ts, {_safe_divide('close - open', 'high - low')} AS bop FROM bars"
)

_CMO = f"""
    SELECT symbol, ts, if(n > 10, {_safe_divide("100 * (u - d)", "u + d")}, NULL) AS cmo
    FROM (
        SELECT *, sum(greatest(open - last_open, 0)) {_last(10)} AS u,
            sum(greatest(last_open - open, 0)) {_last(10)} AS d
        FROM bars)"""

_AROON = f"""
    SELECT symbol, ts, if(n > 10, 10 * (11 - list_position(highs, list_max(highs))), NULL)::DOUBLE AS aroon_up,
        if(n > 10, 10 * (11 - list_position(lows, list_min(lows))), NULL)::DOUBLE AS aroon_down,
        aroon_up - aroon_down AS aroonosc
    FROM (
        SELECT *, list_reverse(list(high) {_last(11)}) AS highs, list_reverse(list(low) {_last(11)}) AS lows
        FROM bars)"""

_MFI = f"""
    SELECT symbol, ts, if(n > 10, {_safe_divide("100 * p", "p + m")}, NULL) AS mfi
    FROM (
        SELECT *, sum(if(tp - last_tp >= 1e-9, tp * volume, 0)) {_last(10)} AS p,
            sum(if(last_tp - tp >= 1e-9, tp * volume, 0)) {_last(10)} AS m
        FROM (SELECT *, (high + low + close) / 3 AS tp, {_lag("(high + low + close) / 3")} AS last_tp FROM bars))"""


def _buying_pressure(period: int) -> str:
    return _safe_divide(
        f"sum(close - least(low, last_close)) {_last(period)}",
        f"sum({_TRUE_RANGE}) {_last(period)}",
    )


_ULTOSC = f"""
    SELECT symbol, ts, CASE WHEN n > 28 THEN
        100 * (4 * {_buying_pressure(7)} + 2 * {_buying_pressure(14)} + {_buying_pressure(28)}) / 7 END AS ultosc
    FROM bars"""

_RANGES = f"""
    SELECT symbol, ts, {_TRUE_RANGE} AS trange, atr, if(n > 10, {_safe_divide("100 * atr", "close")}, NULL) AS natr
    FROM {_wilder("bars", "atr", _TRUE_RANGE)}"""

_DIRECTIONAL_MOVEMENT = """(
    SELECT *, high - last_high AS u, last_low - low AS d,
        u * (u > greatest(d, 0) + 1e-9)::INT AS up, d * (d > greatest(u, 0) + 1e-9)::INT AS down
    FROM bars)"""
_MOVEMENT_INDEX = f"""(
    SELECT symbol, ts, 10 * ru AS plus_dm, 10 * rd AS minus_dm,
        {_safe_divide("100 * ru", "rt")} AS plus_di, {_safe_divide("100 * rd", "rt")} AS minus_di,
        {_safe_divide("100 * abs(plus_di - minus_di)", "plus_di + minus_di")} AS dx
    FROM {_wilder(_wilder(_wilder(_DIRECTIONAL_MOVEMENT, "ru", "up"), "rd", "down"), "rt", _TRUE_RANGE)})"""
_DIRECTIONAL = f"SELECT * EXCLUDE (a), (a + {_lag('a', 9)}) / 2 AS adxr FROM {_wilder(_MOVEMENT_INDEX, 'a', 'dx')}"

_MONEY_FLOW_VOLUME = _safe_divide(
    "volume * ((close - low) - (high - close))", "high - low"
)
_AD_LINE = f"(SELECT *, sum({_MONEY_FLOW_VOLUME}) {_last('UNBOUNDED')} AS ad FROM bars)"
_AD = f"SELECT symbol, ts, ad, fast - slow AS adosc FROM {_ema(_ema(_AD_LINE, 'fast', 'ad', 3), 'slow', 'ad')}"

_OBV = f"""
    SELECT symbol, ts, (sum(volume * if(n = 1, 1, sign(close - last_close))) {_last("UNBOUNDED")})::DOUBLE AS obv
    FROM bars"""


def _hilbert(values: str) -> str:
    """Build the Hilbert transform expression for a list ordered newest first."""
    taps = f"0.0962 * {values}[1] + 0.5769 * {values}[3] - 0.5769 * {values}[5] - 0.0962 * {values}[7]"
    return f"({taps}) * (0.075 * p + 0.54)"


# Bars with `ss` (smoothed opens, newest first), `c` (dominant cycle period), `i` (in-phase) and `q` (quadrature).
_CYCLE_TERMS = f"""(
    WITH RECURSIVE smoothed AS MATERIALIZED (
        SELECT *, list_reverse(list(s) {_last(50)}) AS ss
        FROM (SELECT symbol, ts, n, open, coalesce({_weighted_average("open", 4, 3, 2, 1)}, 0) AS s FROM bars)),
    walk AS (
        SELECT symbol, n, repeat([0e0], 6) AS ds, ds AS qs, ds AS ins,
            0e0 AS a, 0e0 AS b, 0e0 AS re, 0e0 AS im, 0e0 AS p, 0e0 AS c
        FROM smoothed WHERE n = 6
        UNION ALL (
            WITH detrended AS (
                SELECT walk.* REPLACE (walk.n + 1 AS n, [{_hilbert("ss")}] || ds[:6] AS ds)
                FROM walk JOIN smoothed ON smoothed.symbol = walk.symbol AND smoothed.n = walk.n + 1),
            parts AS (
                SELECT * REPLACE ([{_hilbert("ds")}] || qs[:6] AS qs, [ds[4]] || ins[:6] AS ins) FROM detrended),
            phasor AS (
                SELECT *, 0.2 * (ins[1] - {_hilbert("qs")}) + 0.8 * a AS a2,
                    0.2 * (qs[1] + {_hilbert("ins")}) + 0.8 * b AS b2
                FROM parts),
            turned AS (
                SELECT *, 0.2 * (a2 * a + b2 * b) + 0.8 * re AS re2, 0.2 * (a2 * b - b2 * a) + 0.8 * im AS im2
                FROM phasor),
            measured AS (
                SELECT *, if(im2 = 0 OR re2 = 0, p, 360 / degrees(atan(im2 / re2))) AS r,
                    0.2 * least(greatest(least(greatest(r, 0.67 * p), 1.5 * p), 6), 50) + 0.8 * p AS p2
                FROM turned)
            SELECT symbol, n, ds, qs, ins, a2, b2, re2, im2, p2, 0.33 * p2 + 0.67 * c FROM measured))
    SELECT smoothed.*, c, floor(c + 0.5)::INT AS span, coalesce(ins[1], 0) AS i, coalesce(qs[1], 0) AS q
    FROM smoothed LEFT JOIN walk USING (symbol, n))"""

_HT_CYCLE = f"""
    SELECT symbol, ts, if(n > 32, c, NULL) AS ht_dcperiod, if(n > 32, i, NULL) AS ht_inphase,
        if(n > 32, q, NULL) AS ht_quadrature
    FROM {_CYCLE_TERMS}"""

_MAMA_RATE = f"""(
    SELECT *, greatest(0.5 / greatest({_lag("g")} - g, 1), 0.05) AS w
    FROM (SELECT *, if(abs(i) < 1e-9, 0, degrees(atan(q / i))) AS g FROM {_CYCLE_TERMS}))"""
_MAMA = f"""
    SELECT symbol, ts, if(n > 32, leader, NULL) AS mama, if(n > 32, follower, NULL) AS fama
    FROM {_adaptive_smoothing(_adaptive_smoothing(_MAMA_RATE, "leader", "open", "w"), "follower", "leader", "w / 2")}"""


def _wave_sum(trig_fn: str) -> str:
    total = f"list_sum(list_transform(ss[:span], lambda y, k: {trig_fn}(radians(360 * (k - 1) / span)) * y))"
    return f"if(abs({total}) < 1e-9, 0, {total})"


_PHASE_TERMS = f"""(
    SELECT *, {_weighted_average("m", 4, 3, 2, 1)} AS trendline, if(turned > 315, turned - 360, turned) AS phase,
        sin(radians(phase)) AS sine, sin(radians(phase + 45)) AS lead_sine
    FROM (
        SELECT *, if(b = 0, 90 * sign(a), degrees(atan(a / b))) + 90 + 360 / c + if(b < 0, 180, 0) AS turned
        FROM (
            SELECT *, list_avg(list_reverse(list(open) {_last(50)})[:span]) AS m,
                {_wave_sum("sin")} AS a, {_wave_sum("cos")} AS b
            FROM {_CYCLE_TERMS})))"""

_HT_TRENDLINE = f"SELECT symbol, ts, if(n > 63, trendline, NULL) AS ht_trendline FROM {_PHASE_TERMS}"

_HT_PHASE = f"""
    SELECT symbol, ts, if(n > 63, phase, NULL) AS ht_dcphase, if(n > 63, sine, NULL) AS ht_sine,
        if(n > 63, lead_sine, NULL) AS ht_lead_sine
    FROM {_PHASE_TERMS}"""

_HT_TRENDMODE = f"""
    SELECT symbol, ts, CASE
        WHEN n <= 63 THEN NULL
        WHEN abs(s - trendline) >= 0.015 * abs(trendline) THEN 1
        WHEN n + 1 - max(if(crossing, n, 1)) {_last("UNBOUNDED")} < c / 2 THEN 0
        WHEN step > 0.67 * 360 / c AND step < 1.5 * 360 / c THEN 0
        ELSE 1 END AS ht_trendmode
    FROM (
        SELECT *, (sine > lead_sine) != {_lag("sine > lead_sine")} AS crossing, phase - {_lag("phase")} AS step
        FROM {_PHASE_TERMS})"""

TRENDING_DEFINITIONS = (_SMA, _EMA, _MACD, _AROON, _BBANDS, _AD, _OBV)
ALL_DEFINITIONS = (
    *TRENDING_DEFINITIONS,
    *(_WMA, _DEMA_TEMA, _TRIMA, _KAMA, _T3, _MIDPOINTS, _SAR),
    *(
        _WILLR,
        _APO_PPO,
        _MOMENTUM,
        _BOP,
        _CMO,
        _MFI,
        _TRIX,
        _ULTOSC,
        _RANGES,
        _DIRECTIONAL,
    ),
    *(_HT_CYCLE, _MAMA, _HT_TRENDLINE, _HT_PHASE, _HT_TRENDMODE),
)

SMA = build_indicator_query(_SMA)
EMA = build_indicator_query(_EMA)
WMA = build_indicator_query(_WMA)
DEMA_TEMA = build_indicator_query(_DEMA_TEMA)
TRIMA = build_indicator_query(_TRIMA)
KAMA = build_indicator_query(_KAMA)
T3 = build_indicator_query(_T3)
BBANDS = build_indicator_query(_BBANDS)
MIDPOINTS = build_indicator_query(_MIDPOINTS)
SAR = build_indicator_query(_SAR)
MACD = build_indicator_query(_MACD)
WILLR = build_indicator_query(_WILLR)
APO_PPO = build_indicator_query(_APO_PPO)
MOMENTUM = build_indicator_query(_MOMENTUM)
BOP = build_indicator_query(_BOP)
CMO = build_indicator_query(_CMO)
AROON = build_indicator_query(_AROON)
MFI = build_indicator_query(_MFI)
TRIX = build_indicator_query(_TRIX)
ULTOSC = build_indicator_query(_ULTOSC)
TRUE_RANGE = build_indicator_query(_RANGES)
DIRECTIONAL = build_indicator_query(_DIRECTIONAL)
AD_ADOSC = build_indicator_query(_AD)
OBV = build_indicator_query(_OBV)
HT_CYCLE = build_indicator_query(_HT_CYCLE)
MAMA = build_indicator_query(_MAMA)
HT_TRENDLINE = build_indicator_query(_HT_TRENDLINE)
HT_PHASE = build_indicator_query(_HT_PHASE)
HT_TRENDMODE = build_indicator_query(_HT_TRENDMODE)
