"""Jobs that publish indicator columns per symbol and bar.

Each job builds the shared indicator frame over the clean bars and selects its columns;
Catalyst prunes the windows and smoothing columns a job does not reference. Indicators
are computed over each symbol's whole clean history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.operators.indicators import add_calendar, add_indicators, add_price_changes
from kandela.operators.labels import label_direction, label_significant_move
from kandela.operators.windows import by_symbol
from kandela.plans.features import (
    FULL_FEATURES,
    add_moving_average_flags,
    basic_feature_table,
    feature_table,
    indicator_table,
)
from kandela.plans.inputs import clean_bars, clean_index
from kandela.plans.market_data import CLEAN_BARS_SQL, CLEAN_INDEX_SQL

KEY = ["symbol", "date"]


def indicator_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with every price/volume indicator and calendar column (no market)."""
    return add_calendar(add_moving_average_flags(add_indicators(clean_bars(spark, data_dir))))


def market_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars with indicators and the benchmark-index context."""
    return indicator_table(clean_bars(spark, data_dir), clean_index(spark, data_dir), "full")


def _select(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*KEY, *cols)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple moving averages of the close over 10, 20, 50 and 200 bars, crossover and price-above-average flags."""
    return _select(
        indicator_frame(spark, data_dir),
        ["SMA_10", "SMA_20", "SMA_50", "SMA_200", "SMA_cross_10_50", "SMA_cross_20_200", "Price_SMA20", "Price_SMA50", "Price_SMA200"],
    )


def ema_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential moving averages of the close over 9, 21 and 50 bars."""
    return _select(indicator_frame(spark, data_dir), ["EMA_9", "EMA_21", "EMA_50"])


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder RSI over 7, 14 and 21 bars and the one-bar change of the 14-bar value."""
    return _select(indicator_frame(spark, data_dir), ["RSI_7", "RSI_14", "RSI_21", "RSI_diff"])


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD (12/26 EMA difference), its 9-bar signal line, histogram and signal-above flag."""
    return _select(indicator_frame(spark, data_dir), ["MACD", "MACD_sig", "MACD_hist", "MACD_cross"])


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar Bollinger bands (two population deviations), width, position and squeeze flag."""
    return _select(
        indicator_frame(spark, data_dir), ["BB_mid", "BB_upper", "BB_lower", "BB_width", "BB_pos", "BB_squeeze"]
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar Wilder ATR, as a fraction of the close and relative to its 20-bar mean."""
    return _select(indicator_frame(spark, data_dir), ["ATR", "ATR_pct", "ATR_ratio"])


def volume_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume against its 20-bar mean, and that mean against its own 5-bar mean."""
    return _select(indicator_frame(spark, data_dir), ["Vol_SMA20", "Vol_ratio", "Vol_SMA_ratio"])


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-balance volume from the first bar and its five-bar change."""
    return _select(indicator_frame(spark, data_dir), ["OBV", "OBV_slope"])


def vwap_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of the close from the volume-weighted price accumulated since the first bar."""
    return _select(indicator_frame(spark, data_dir), ["VWAP_dist"])


def returns_and_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of change (percent) over 5, 10 and 20 bars and returns over 1 to 20 bars."""
    return _select(
        indicator_frame(spark, data_dir),
        ["ROC_5", "ROC_10", "ROC_20", "Return_1d", "Return_2d", "Return_3d", "Return_5d", "Return_10d", "Return_20d"],
    )


def price_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest high and lowest low over 10, 20 and 252 bars and the close's position in each."""
    return _select(
        indicator_frame(spark, data_dir),
        ["High_10", "Low_10", "High_20", "Low_20", "High_52w", "Low_52w", "Pos_10", "Pos_20", "Pos_52w"],
    )


def candle_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle body and shadows relative to the open, body share, higher-high and lower-low flags."""
    return _select(
        indicator_frame(spark, data_dir), ["Body", "Shadow_up", "Shadow_dn", "Body_ratio", "Higher_high", "Lower_low"]
    )


def stochastic_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stochastic oscillator 14-3-3: close within the 14-bar range, smoothed twice over 3 bars."""
    return _select(indicator_frame(spark, data_dir), ["STOCH_k", "STOCH_d"])


def williams_r(spark: SparkSession, data_dir: str) -> DataFrame:
    """Williams percent range over 14 bars."""
    return _select(indicator_frame(spark, data_dir), ["WILLR"])


def commodity_channel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity channel index over 14 bars with constant 0.015."""
    return _select(indicator_frame(spark, data_dir), ["CCI"])


def directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wilder directional indicators, ADX over 14 bars and the ADX-above-25 flag."""
    return _select(indicator_frame(spark, data_dir), ["DI_plus", "DI_minus", "ADX", "ADX_trend"])


def ichimoku_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ichimoku conversion and base lines, leading spans shifted 26 bars, close-above-cloud flag."""
    return _select(indicator_frame(spark, data_dir), ["TENKAN", "KIJUN", "SENKOU_A", "SENKOU_B", "ICH_cloud_pos"])


def trend_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMA trend strength, 20-bar return volatility and volatility against its 100-bar mean."""
    return _select(indicator_frame(spark, data_dir), ["Trend_strength", "Volatility_20", "Vol_regime"])


def breakouts_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breakouts above or below the previous 20-bar channel and the opening gap."""
    return _select(indicator_frame(spark, data_dir), ["Breakout_20", "Breakdown_20", "Gap_pct"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month, quarter, ISO week and month or quarter boundary flags of each bar."""
    return _select(
        add_calendar(clean_bars(spark, data_dir)),
        ["Day_of_week", "Month", "Quarter", "Week_of_year", "Is_month_start", "Is_month_end", "Is_quarter_end"],
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next close, one-row change and return, and running volume per symbol."""
    return _select(
        add_price_changes(clean_bars(spark, data_dir)),
        ["prev_close", "next_close", "close_diff", "pct_change_1", "volume_cum"],
    )


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark-index returns, RSI, trend flag and volatility on each stock's own dates."""
    return _select(
        market_frame(spark, data_dir),
        ["MKT_ret_1d", "MKT_ret_3d", "MKT_ret_5d", "MKT_rsi_14", "MKT_trend_20_50", "MKT_vol_10"],
    )


def relative_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative returns over 5 and 20 bars, 60-bar beta and 20-bar correlation to the index."""
    return _select(market_frame(spark, data_dir), ["Rel_5", "Rel_20", "Beta_60", "Corr_20"])


def feature_table_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 87-feature table of the full training profile, one row per clean bar."""
    return feature_table(clean_bars(spark, data_dir), clean_index(spark, data_dir), "full")


def feature_table_two_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 77-feature table of the dashboard's profile (no market columns, epsilon denominators)."""
    return feature_table(clean_bars(spark, data_dir), None, "two_day")


def feature_table_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prototype's ten features for 2018 to 2023 with a next-day target, incomplete rows dropped."""
    return basic_feature_table(clean_bars(spark, data_dir))


def label_significant_move_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar direction labels, only for moves beyond a volatility-scaled floor."""
    return label_significant_move(indicator_frame(spark, data_dir)).select(*KEY, "target")


def label_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-bar-ahead direction and next-day direction (last row labelled 0)."""
    return label_direction(clean_bars(spark, data_dir)).select(*KEY, "target_2d", "target_next")


def _last_rows(df: DataFrame) -> DataFrame:
    """Each symbol's last bar, found from its row position (no extra shuffle)."""
    rn = F.row_number().over(by_symbol())
    return df.withColumn("_rn", rn).filter(F.col("_rn") == F.col("_nbars")).drop("_rn")


SNAPSHOT = [
    ("current_price", "close", 2),
    ("rsi", "RSI_14", 2),
    ("macd", "MACD", 4),
    ("sma_20", "SMA_20", 2),
    ("sma_50", "SMA_50", 2),
    ("sma_200", "SMA_200", 2),
    ("bb_pos", "BB_pos", 2),
    ("bb_squeeze", "BB_squeeze", None),
    ("vol_ratio", "Vol_ratio", 2),
    ("atr_pct", "ATR_pct", 4),
    ("adx", "ADX", 2),
    ("stoch_k", "STOCH_k", 2),
    ("willr", "WILLR", 2),
    ("cci", "CCI", 2),
    ("ich_cloud_pos", "ICH_cloud_pos", None),
    ("obv_slope", "OBV_slope", 0),
]


def snapshot_columns() -> list:
    out = []
    for name, source, places in SNAPSHOT:
        c = F.col(source)
        out.append((F.round(c, places) if places is not None else c).alias(name))
    return out


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's indicator values on its last clean bar, rounded for display."""
    return _last_rows(indicator_frame(spark, data_dir)).select("symbol", "date", *snapshot_columns())


CHART_BARS = 520
CHART_COLUMNS = [
    "open", "high", "low", "close", "SMA_20", "SMA_50", "SMA_200", "BB_upper", "BB_lower", "RSI_14",
    "STOCH_k", "STOCH_d", "MACD", "MACD_sig", "MACD_hist", "Vol_SMA20", "ADX", "DI_plus", "DI_minus",
]


def chart_series(spark: SparkSession, data_dir: str, n: int = CHART_BARS) -> DataFrame:
    """The last n clean bars per symbol with the charted series as 32-bit floats."""
    df = indicator_frame(spark, data_dir).withColumn("_rn", F.row_number().over(by_symbol()))
    return chart_rows(df.filter(F.col("_nbars") - F.col("_rn") < n))


def chart_rows(indicators: DataFrame) -> DataFrame:
    """The charted series of indicator rows, in compact types."""
    cols = [F.col(c).cast("float").alias(c) for c in CHART_COLUMNS]
    return indicators.select("symbol", "date", *cols[:4], F.col("volume").cast("long").alias("volume"), *cols[4:])


def range_leaders_screen(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Symbols trading highest in their 20-bar range on their latest bar (top k)."""
    last = _last_rows(indicator_frame(spark, data_dir)).filter(F.col("Pos_20").isNotNull())
    top = last.orderBy(F.col("Pos_20").desc(), F.col("symbol")).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("Pos_20").desc(), F.col("symbol")))
    return top.select(
        rank.alias("rank"), "symbol", "date", "close", "Pos_20", "Return_20d", "SMA_cross_10_50", "SMA_cross_20_200"
    )


# DuckDB statements stating what the jobs above return, over tables registered as views
# under their stored names. Tests compare each job with its statement.

_CLEAN = "WITH clean AS (" + CLEAN_BARS_SQL + ")"

CALENDAR_FEATURES_SQL = _CLEAN + """
SELECT symbol, date, CAST(isodow(date) - 1 AS INTEGER) AS Day_of_week, CAST(month(date) AS INTEGER) AS Month,
    CAST(quarter(date) AS INTEGER) AS Quarter, CAST(weekofyear(date) AS INTEGER) AS Week_of_year,
    CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS Is_month_start,
    CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS Is_month_end,
    CASE WHEN date = last_day(date) AND month(date) % 3 = 0 THEN 1 ELSE 0 END AS Is_quarter_end
FROM clean
"""

PRICE_CHANGES_SQL = _CLEAN + """, w AS (
    SELECT symbol, date, close,
        lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
        lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close,
        CAST(sum(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS volume_cum
    FROM clean
)
SELECT symbol, date, prev_close, next_close, close - prev_close AS close_diff,
    close / nullif(prev_close, 0) - 1 AS pct_change_1, volume_cum
FROM w
"""

_ROLL = "CASE WHEN count({x}) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {p} PRECEDING AND CURRENT ROW) = {n} THEN {f}({x}) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {p} PRECEDING AND CURRENT ROW) END"


def _roll(f: str, x: str, n: int) -> str:
    return _ROLL.format(f=f, x=x, n=n, p=n - 1)


MOVING_AVERAGES_SQL = _CLEAN + """, s AS (
    SELECT symbol, date, close, """ + ", ".join(f"{_roll('avg', 'close', n)} AS SMA_{n}" for n in (10, 20, 50, 200)) + """
    FROM clean
)
SELECT symbol, date, SMA_10, SMA_20, SMA_50, SMA_200,
    CASE WHEN SMA_10 > SMA_50 THEN 1 ELSE 0 END AS SMA_cross_10_50,
    CASE WHEN SMA_20 > SMA_200 THEN 1 ELSE 0 END AS SMA_cross_20_200,
    CASE WHEN close > SMA_20 THEN 1 ELSE 0 END AS Price_SMA20,
    CASE WHEN close > SMA_50 THEN 1 ELSE 0 END AS Price_SMA50,
    CASE WHEN close > SMA_200 THEN 1 ELSE 0 END AS Price_SMA200
FROM s
"""

RETURNS_AND_ROC_SQL = _CLEAN + """, l AS (
    SELECT symbol, date, close, """ + ", ".join(
    f"lag(close, {k}) OVER (PARTITION BY symbol ORDER BY date) AS c{k}" for k in (1, 2, 3, 5, 10, 20)
) + """ FROM clean
)
SELECT symbol, date, """ + ", ".join(f"100 * (close - c{k}) / nullif(c{k}, 0) AS ROC_{k}" for k in (5, 10, 20)) + ", " + ", ".join(
    f"close / nullif(c{k}, 0) - 1 AS Return_{k}d" for k in (1, 2, 3, 5, 10, 20)
) + """
FROM l
"""

PRICE_CHANNELS_SQL = _CLEAN + """, c AS (
    SELECT symbol, date, close, """ + ", ".join(
    f"{_roll('max', 'high', n)} AS High_{name}, {_roll('min', 'low', n)} AS Low_{name}"
    for n, name in ((10, "10"), (20, "20"), (252, "52w"))
) + """ FROM clean
)
SELECT symbol, date, High_10, Low_10, High_20, Low_20, High_52w, Low_52w, """ + ", ".join(
    f"(close - Low_{name}) / nullif(High_{name} - Low_{name} + 1e-9, 0) AS Pos_{name}" for name in ("10", "20", "52w")
) + """
FROM c
"""

CANDLE_SHAPE_SQL = _CLEAN + """, b AS (
    SELECT symbol, date, (close - open) / nullif(open + 1e-9, 0) AS Body,
        (high - greatest(close, open)) / nullif(open + 1e-9, 0) AS Shadow_up,
        (least(close, open) - low) / nullif(open + 1e-9, 0) AS Shadow_dn,
        CASE WHEN high > lag(high) OVER (PARTITION BY symbol ORDER BY date) THEN 1 ELSE 0 END AS Higher_high,
        CASE WHEN low < lag(low) OVER (PARTITION BY symbol ORDER BY date) THEN 1 ELSE 0 END AS Lower_low
    FROM clean
)
SELECT symbol, date, Body, Shadow_up, Shadow_dn,
    abs(Body) / nullif(Shadow_up + Shadow_dn + abs(Body) + 1e-9, 0) AS Body_ratio, Higher_high, Lower_low
FROM b
"""

BREAKOUTS_AND_GAPS_SQL = _CLEAN + """, p AS (
    SELECT symbol, date, open, close,
        lag(close) OVER (PARTITION BY symbol ORDER BY date) AS c1,
        CASE WHEN count(high) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20
            THEN max(high) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS ph,
        CASE WHEN count(low) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20
            THEN min(low) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS pl
    FROM clean
)
SELECT symbol, date, CASE WHEN close > ph THEN 1 ELSE 0 END AS Breakout_20,
    CASE WHEN close < pl THEN 1 ELSE 0 END AS Breakdown_20, (open - c1) / nullif(c1 + 1e-9, 0) AS Gap_pct
FROM p
"""

VWAP_DISTANCE_SQL = _CLEAN + """, v AS (
    SELECT symbol, date, close,
        sum((high + low + close) / 3 * volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tpv,
        sum(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vv
    FROM clean
)
SELECT symbol, date, (close - tpv / nullif(vv, 0)) / nullif(close, 0) AS VWAP_dist FROM v
"""

ON_BALANCE_VOLUME_SQL = _CLEAN + """, s AS (
    SELECT symbol, date, CASE WHEN lag(close) OVER w IS NULL THEN volume
        ELSE sign(close - lag(close) OVER w) * volume END AS step
    FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
), o AS (
    SELECT symbol, date, CAST(sum(step) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS OBV FROM s
)
SELECT symbol, date, OBV, OBV - lag(OBV, 5) OVER (PARTITION BY symbol ORDER BY date) AS OBV_slope FROM o
"""

LABEL_DIRECTION_SQL = _CLEAN + """, l AS (
    SELECT symbol, date, close, lead(close, 1) OVER w AS n1, lead(close, 2) OVER w AS n2
    FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, CASE WHEN n2 IS NULL THEN NULL WHEN n2 > close THEN 1 ELSE 0 END AS target_2d,
    CASE WHEN n1 > close THEN 1 ELSE 0 END AS target_next
FROM l
"""

_LEADER_WINDOWS = ", ".join(
    [
        f"{_roll('avg', 'close', 10)} AS s10",
        f"{_roll('avg', 'close', 20)} AS s20",
        f"{_roll('avg', 'close', 50)} AS s50",
        f"{_roll('avg', 'close', 200)} AS s200",
        f"{_roll('max', 'high', 20)} AS h20",
        f"{_roll('min', 'low', 20)} AS l20",
    ]
)

RANGE_LEADERS_SQL = _CLEAN + """, f AS (
    SELECT symbol, date, close,
        count(*) OVER (PARTITION BY symbol) AS n,
        row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
        close / nullif(lag(close, 20) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS Return_20d,
        """ + _LEADER_WINDOWS + """
    FROM clean
), last AS (
    SELECT *, (close - l20) / nullif(h20 - l20 + 1e-9, 0) AS Pos_20 FROM f WHERE rn = n
)
SELECT CAST(row_number() OVER (ORDER BY Pos_20 DESC, symbol) AS INTEGER) AS rank, symbol, date, close, Pos_20, Return_20d,
    CASE WHEN s10 > s50 THEN 1 ELSE 0 END AS SMA_cross_10_50, CASE WHEN s20 > s200 THEN 1 ELSE 0 END AS SMA_cross_20_200
FROM last WHERE Pos_20 IS NOT NULL ORDER BY Pos_20 DESC, symbol LIMIT 5
"""


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


# Smoothed indicators stated as recursive CTEs: each symbol's rows are numbered k = 1, 2, ...
# and the recursion carries the smoothed state from row k to row k + 1.
_NUMBERED = """, n AS (
    SELECT symbol, date, open, high, low, close, volume,
        row_number() OVER (PARTITION BY symbol ORDER BY date) AS k,
        lag(close) OVER (PARTITION BY symbol ORDER BY date) AS c1,
        lag(high) OVER (PARTITION BY symbol ORDER BY date) AS h1,
        lag(low) OVER (PARTITION BY symbol ORDER BY date) AS l1
    FROM clean
)"""


def _seed_avg(x: str, n: int) -> str:
    return f"avg({x}) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _step(state: str, x: str, seed_k: int, seed: str, alpha: float) -> str:
    return (
        f"CASE WHEN n.k = {seed_k} THEN {seed} WHEN n.k > {seed_k} THEN "
        f"{_d(alpha)} * {x} + {_d(1.0 - alpha)} * r.{state} END"
    )


EMA_LINES_SQL = "WITH RECURSIVE clean AS (" + CLEAN_BARS_SQL + ")" + _NUMBERED + """, s AS (
    SELECT *, """ + f"{_seed_avg('close', 9)} AS a9, {_seed_avg('close', 21)} AS a21, {_seed_avg('close', 50)} AS a50" + """
    FROM n
), r AS (
    SELECT symbol, k, date, CAST(NULL AS DOUBLE) AS e9, CAST(NULL AS DOUBLE) AS e21, CAST(NULL AS DOUBLE) AS e50
    FROM s WHERE k = 1
    UNION ALL
    SELECT n.symbol, n.k, n.date, """ + ", ".join(
    _step(f"e{p}", "n.close", p, f"n.a{p}", 2.0 / (p + 1)) for p in (9, 21, 50)
) + """
    FROM r JOIN s AS n ON n.symbol = r.symbol AND n.k = r.k + 1
)
SELECT symbol, date, e9 AS EMA_9, e21 AS EMA_21, e50 AS EMA_50 FROM r
"""

RSI_SQL = "WITH RECURSIVE clean AS (" + CLEAN_BARS_SQL + ")" + _NUMBERED + """, s AS (
    SELECT *, """ + ", ".join(
    f"{_seed_avg('greatest(close - c1, 0.0)', p)} AS ag{p}, {_seed_avg('greatest(c1 - close, 0.0)', p)} AS al{p}" for p in (7, 14, 21)
) + """
    FROM n
), r AS (
    SELECT symbol, k, date, """ + ", ".join(f"CAST(NULL AS DOUBLE) AS g{p}, CAST(NULL AS DOUBLE) AS l{p}" for p in (7, 14, 21)) + """
    FROM s WHERE k = 1
    UNION ALL
    SELECT n.symbol, n.k, n.date, """ + ", ".join(
    _step(f"g{p}", "greatest(n.close - n.c1, 0.0)", p + 1, f"n.ag{p}", 1.0 / p)
    + ", "
    + _step(f"l{p}", "greatest(n.c1 - n.close, 0.0)", p + 1, f"n.al{p}", 1.0 / p)
    for p in (7, 14, 21)
) + """
    FROM r JOIN s AS n ON n.symbol = r.symbol AND n.k = r.k + 1
), v AS (
    SELECT symbol, date, """ + ", ".join(f"100 * g{p} / nullif(g{p} + l{p}, 0) AS RSI_{p}" for p in (7, 14, 21)) + """
    FROM r
)
SELECT symbol, date, RSI_7, RSI_14, RSI_21, RSI_14 - lag(RSI_14) OVER (PARTITION BY symbol ORDER BY date) AS RSI_diff FROM v
"""

_TRUE_RANGE = "CASE WHEN c1 IS NULL THEN high - low ELSE greatest(high - low, abs(high - c1), abs(low - c1)) END"

AVERAGE_TRUE_RANGE_SQL = "WITH RECURSIVE clean AS (" + CLEAN_BARS_SQL + ")" + _NUMBERED + """, s AS (
    SELECT *, """ + _TRUE_RANGE + " AS tr, " + _seed_avg(_TRUE_RANGE, 14) + """ AS atr0 FROM n
), r AS (
    SELECT symbol, k, date, close, CAST(NULL AS DOUBLE) AS atr FROM s WHERE k = 1
    UNION ALL
    SELECT n.symbol, n.k, n.date, n.close, """ + _step("atr", "n.tr", 14, "n.atr0", 1.0 / 14) + """
    FROM r JOIN s AS n ON n.symbol = r.symbol AND n.k = r.k + 1
)
SELECT symbol, date, atr AS ATR, atr / nullif(close, 0) AS ATR_pct,
    atr / nullif(CASE WHEN count(atr) OVER w20 = 20 THEN avg(atr) OVER w20 END, 0) AS ATR_ratio
FROM r WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

MACD_SQL = "WITH RECURSIVE clean AS (" + CLEAN_BARS_SQL + ")" + _NUMBERED + """, s AS (
    SELECT *, """ + f"{_seed_avg('close', 12)} AS a12, {_seed_avg('close', 26)} AS a26" + """ FROM n
), r AS (
    SELECT symbol, k, date, CAST(NULL AS DOUBLE) AS e12, CAST(NULL AS DOUBLE) AS e26,
        CAST(NULL AS DOUBLE) AS msum, CAST(NULL AS DOUBLE) AS sig
    FROM s WHERE k = 1
    UNION ALL
    SELECT n.symbol, n.k, n.date, nxt.e12, nxt.e26,
        CASE WHEN n.k >= 26 AND n.k <= 34 THEN coalesce(r.msum, 0.0) + (nxt.e12 - nxt.e26) END,
        CASE WHEN n.k = 34 THEN (r.msum + (nxt.e12 - nxt.e26)) / 9.0
             WHEN n.k > 34 THEN """ + _d(0.2) + " * (nxt.e12 - nxt.e26) + " + _d(0.8) + """ * r.sig END
    FROM r JOIN s AS n ON n.symbol = r.symbol AND n.k = r.k + 1,
    LATERAL (SELECT """ + _step("e12", "n.close", 12, "n.a12", 2.0 / 13) + " AS e12, " + _step("e26", "n.close", 26, "n.a26", 2.0 / 27) + """ AS e26) nxt
)
SELECT symbol, date, e12 - e26 AS MACD, sig AS MACD_sig, e12 - e26 - sig AS MACD_hist,
    CASE WHEN e12 - e26 > sig THEN 1 ELSE 0 END AS MACD_cross
FROM r
"""

_PLUS_DM = "CASE WHEN h1 IS NULL THEN NULL WHEN high - h1 > l1 - low AND high - h1 > 0 THEN high - h1 ELSE 0.0 END"
_MINUS_DM = "CASE WHEN h1 IS NULL THEN NULL WHEN l1 - low > high - h1 AND l1 - low > 0 THEN l1 - low ELSE 0.0 END"

DIRECTIONAL_INDEX_SQL = "WITH RECURSIVE clean AS (" + CLEAN_BARS_SQL + ")" + _NUMBERED + """, s AS (
    SELECT *, """ + _TRUE_RANGE + " AS tr, " + _PLUS_DM + " AS pdm, " + _MINUS_DM + " AS mdm, " + _seed_avg(_TRUE_RANGE, 14) + " AS atr0, " + _seed_avg(_PLUS_DM, 14) + " AS p0, " + _seed_avg(_MINUS_DM, 14) + """ AS m0,
        count(*) OVER (PARTITION BY symbol) AS nbars
    FROM n
), r AS (
    SELECT symbol, k, date, nbars, CAST(NULL AS DOUBLE) AS atr, CAST(NULL AS DOUBLE) AS sp, CAST(NULL AS DOUBLE) AS sm,
        CAST(NULL AS DOUBLE) AS dxsum, CAST(NULL AS DOUBLE) AS adx
    FROM s WHERE k = 1
    UNION ALL
    SELECT n.symbol, n.k, n.date, n.nbars, nxt.atr, nxt.sp, nxt.sm,
        CASE WHEN n.k >= 15 AND n.k <= 28 THEN coalesce(r.dxsum, 0.0) + nxt.dx END,
        CASE WHEN n.k = 28 THEN (r.dxsum + nxt.dx) / 14.0
             WHEN n.k > 28 THEN """ + _d(1.0 / 14) + " * nxt.dx + " + _d(1.0 - 1.0 / 14) + """ * r.adx END
    FROM r JOIN s AS n ON n.symbol = r.symbol AND n.k = r.k + 1,
    LATERAL (
        SELECT a.atr, a.sp, a.sm,
            100 * abs(100 * a.sp / nullif(a.atr, 0) - 100 * a.sm / nullif(a.atr, 0))
                / nullif(100 * a.sp / nullif(a.atr, 0) + 100 * a.sm / nullif(a.atr, 0), 0) AS dx
        FROM (SELECT """ + _step("atr", "n.tr", 14, "n.atr0", 1.0 / 14) + " AS atr, " + _step("sp", "n.pdm", 15, "n.p0", 1.0 / 14) + " AS sp, " + _step("sm", "n.mdm", 15, "n.m0", 1.0 / 14) + """ AS sm) a
    ) nxt
), v AS (
    SELECT symbol, date,
        CASE WHEN nbars < 14 THEN 25.0 ELSE 100 * sp / nullif(atr, 0) END AS DI_plus,
        CASE WHEN nbars < 14 THEN 25.0 ELSE 100 * sm / nullif(atr, 0) END AS DI_minus,
        CASE WHEN nbars < 14 THEN 25.0 ELSE adx END AS ADX
    FROM r
)
SELECT symbol, date, DI_plus, DI_minus, ADX, CASE WHEN ADX > 25 THEN 1 ELSE 0 END AS ADX_trend FROM v
"""

_W = "(PARTITION BY symbol ORDER BY date)"

BOLLINGER_BANDS_SQL = _CLEAN + """, b AS (
    SELECT symbol, date, close, """ + _roll("avg", "close", 20) + " AS mid, " + _roll("stddev_pop", "close", 20) + """ AS sd FROM clean
), c AS (
    SELECT symbol, date, close, mid AS BB_mid, mid + 2 * sd AS BB_upper, mid - 2 * sd AS BB_lower,
        ((mid + 2 * sd) - (mid - 2 * sd)) / nullif(mid, 0) AS BB_width,
        (close - (mid - 2 * sd)) / nullif((mid + 2 * sd) - (mid - 2 * sd) + 1e-9, 0) AS BB_pos
    FROM b
)
SELECT symbol, date, BB_mid, BB_upper, BB_lower, BB_width, BB_pos,
    CASE WHEN BB_width < (""" + _roll("avg", "BB_width", 20) + """) THEN 1 ELSE 0 END AS BB_squeeze
FROM c
"""

VOLUME_RATIOS_SQL = _CLEAN + """, v AS (
    SELECT symbol, date, volume, """ + _roll("avg", "volume", 20) + """ AS Vol_SMA20 FROM clean
)
SELECT symbol, date, Vol_SMA20, volume / nullif(Vol_SMA20 + 1e-9, 0) AS Vol_ratio,
    Vol_SMA20 / nullif((""" + _roll("avg", "Vol_SMA20", 5) + """) + 1e-9, 0) AS Vol_SMA_ratio
FROM v
"""

_RANGE14 = _CLEAN + """, r AS (
    SELECT symbol, date, close, count(*) OVER (PARTITION BY symbol) AS nbars,
        """ + _roll("max", "high", 14) + " AS hi, " + _roll("min", "low", 14) + """ AS lo
    FROM clean
)"""

STOCHASTIC_SQL = _RANGE14 + """, k AS (
    SELECT symbol, date, nbars, 100 * (close - lo) / nullif(hi - lo, 0) AS raw FROM r
), k2 AS (
    SELECT symbol, date, nbars, """ + _roll("avg", "raw", 3) + """ AS sk FROM k
), k3 AS (
    SELECT symbol, date, nbars, sk, """ + _roll("avg", "sk", 3) + """ AS sd FROM k2
)
SELECT symbol, date, CASE WHEN nbars < 14 THEN 50.0 ELSE sk END AS STOCH_k,
    CASE WHEN nbars < 14 THEN 50.0 ELSE sd END AS STOCH_d
FROM k3
"""

WILLIAMS_R_SQL = _RANGE14 + """
SELECT symbol, date, CASE WHEN nbars < 14 THEN -50.0 ELSE 100 * ((close - lo) / nullif(hi - lo, 0) - 1) END AS WILLR FROM r
"""

COMMODITY_CHANNEL_SQL = _CLEAN + """, t AS (
    SELECT symbol, date, (high + low + close) / 3 AS tp, count(*) OVER (PARTITION BY symbol) AS nbars,
        CASE WHEN count(*) OVER w14 = 14 THEN list((high + low + close) / 3) OVER w14 END AS win
    FROM clean WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
), m AS (
    SELECT symbol, date, tp, nbars, win, list_sum(win) / 14 AS mean FROM t
)
SELECT symbol, date, CASE WHEN nbars < 14 THEN 0.0
    ELSE (tp - mean) / nullif(0.015 * (list_sum(list_transform(win, lambda x: abs(x - mean))) / 14), 0) END AS CCI
FROM m
"""

ICHIMOKU_SQL = _CLEAN + """, h AS (
    SELECT symbol, date, close, count(*) OVER (PARTITION BY symbol) AS nbars,
        (""" + _roll("max", "high", 9) + " + " + _roll("min", "low", 9) + """) / 2 AS tenkan,
        (""" + _roll("max", "high", 26) + " + " + _roll("min", "low", 26) + """) / 2 AS kijun,
        (""" + _roll("max", "high", 52) + " + " + _roll("min", "low", 52) + """) / 2 AS mid52
    FROM clean
), s AS (
    SELECT *, lag((tenkan + kijun) / 2, 26) OVER """ + _W + " AS span_a, lag(mid52, 26) OVER " + _W + """ AS span_b FROM h
), o AS (
    SELECT symbol, date, close,
        CASE WHEN nbars < 52 THEN close ELSE tenkan END AS TENKAN, CASE WHEN nbars < 52 THEN close ELSE kijun END AS KIJUN,
        CASE WHEN nbars < 52 THEN close ELSE span_a END AS SENKOU_A, CASE WHEN nbars < 52 THEN close ELSE span_b END AS SENKOU_B
    FROM s
)
SELECT symbol, date, TENKAN, KIJUN, SENKOU_A, SENKOU_B,
    CASE WHEN close > greatest(SENKOU_A, SENKOU_B) THEN 1 ELSE 0 END AS ICH_cloud_pos
FROM o
"""

# The index close M on each stock's own dates, and M carried forward over gaps (Mf).
_WITH_INDEX = "WITH RECURSIVE clean AS (" + CLEAN_BARS_SQL + "), idx AS (" + CLEAN_INDEX_SQL + """),
j AS (SELECT c.symbol, c.date, c.close, i.close AS M FROM clean c LEFT JOIN idx i ON c.date = i.date),
f AS (
    SELECT *, last_value(M IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Mf,
        row_number() OVER (PARTITION BY symbol ORDER BY date) AS k,
        M - lag(M) OVER (PARTITION BY symbol ORDER BY date) AS dm
    FROM j
)"""

_PAIR = "CASE WHEN rs IS NOT NULL AND rm IS NOT NULL THEN 1 END"

RELATIVE_TO_MARKET_SQL = _WITH_INDEX + """, r AS (
    SELECT symbol, date, close / nullif(lag(close) OVER w, 0) - 1 AS rs, Mf / nullif(lag(Mf) OVER w, 0) - 1 AS rm,
        (close / nullif(lag(close, 5) OVER w, 0) - 1) - (Mf / nullif(lag(Mf, 5) OVER w, 0) - 1) AS Rel_5,
        (close / nullif(lag(close, 20) OVER w, 0) - 1) - (Mf / nullif(lag(Mf, 20) OVER w, 0) - 1) AS Rel_20
    FROM f WINDOW w AS (PARTITION BY symbol ORDER BY date)
), o AS (
    SELECT symbol, date, Rel_5, Rel_20,
        CASE WHEN count(""" + _PAIR + """) OVER w60 = 60 THEN covar_samp(rs, rm) OVER w60 / (var_samp(rm) OVER w60 + 1e-9) END AS Beta_60,
        CASE WHEN count(""" + _PAIR + """) OVER w20 = 20
            THEN covar_samp(rs, rm) OVER w20 / nullif(stddev_samp(rs) OVER w20 * stddev_samp(rm) OVER w20, 0) END AS Corr_20
    FROM r
    WINDOW w60 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
        w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, date,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE Rel_5 END AS Rel_5,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE Rel_20 END AS Rel_20,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE Beta_60 END AS Beta_60,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE Corr_20 END AS Corr_20
FROM o
"""

_A14, _B14 = _d(1.0 / 14), _d(1.0 - 1.0 / 14)

MARKET_CONTEXT_SQL = _WITH_INDEX + """, s AS (
    SELECT *, CASE WHEN dm IS NOT NULL THEN greatest(dm, 0.0) END AS gain, CASE WHEN dm IS NOT NULL THEN greatest(-dm, 0.0) END AS loss,
        """ + _roll("avg", "M", 20) + " AS m20, " + _roll("avg", "M", 50) + """ AS m50
    FROM f
), r AS (
    SELECT symbol, k, date, CAST(CASE WHEN gain IS NULL THEN 0 ELSE 1 END AS BIGINT) AS cnt,
        coalesce(gain, 0.0) AS gsum, coalesce(loss, 0.0) AS lsum, CAST(NULL AS DOUBLE) AS g, CAST(NULL AS DOUBLE) AS l
    FROM s WHERE k = 1
    UNION ALL
    SELECT n.symbol, n.k, n.date, r.cnt + CASE WHEN n.gain IS NULL THEN 0 ELSE 1 END,
        r.gsum + coalesce(n.gain, 0.0), r.lsum + coalesce(n.loss, 0.0),
        CASE WHEN n.gain IS NULL THEN r.g WHEN r.cnt + 1 = 14 THEN (r.gsum + n.gain) / 14.0
             WHEN r.cnt + 1 > 14 THEN """ + _A14 + " * n.gain + " + _B14 + """ * r.g END,
        CASE WHEN n.loss IS NULL THEN r.l WHEN r.cnt + 1 = 14 THEN (r.lsum + n.loss) / 14.0
             WHEN r.cnt + 1 > 14 THEN """ + _A14 + " * n.loss + " + _B14 + """ * r.l END
    FROM r JOIN s AS n ON n.symbol = r.symbol AND n.k = r.k + 1
), m AS (
    SELECT f.symbol, f.date,
        f.Mf / nullif(lag(f.Mf, 1) OVER w, 0) - 1 AS MKT_ret_1d,
        f.Mf / nullif(lag(f.Mf, 3) OVER w, 0) - 1 AS MKT_ret_3d,
        f.Mf / nullif(lag(f.Mf, 5) OVER w, 0) - 1 AS MKT_ret_5d,
        100 * r.g / nullif(r.g + r.l, 0) AS MKT_rsi_14,
        CASE WHEN f.m20 > f.m50 THEN 1.0 ELSE 0.0 END AS MKT_trend_20_50
    FROM s AS f JOIN r ON f.symbol = r.symbol AND f.date = r.date
    WINDOW w AS (PARTITION BY f.symbol ORDER BY f.date)
), o AS (
    SELECT *, """ + _roll("stddev_samp", "MKT_ret_1d", 10) + """ AS MKT_vol_10 FROM m
)
SELECT symbol, date,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE MKT_ret_1d END AS MKT_ret_1d,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE MKT_ret_3d END AS MKT_ret_3d,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE MKT_ret_5d END AS MKT_ret_5d,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE MKT_rsi_14 END AS MKT_rsi_14,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE MKT_trend_20_50 END AS MKT_trend_20_50,
    CASE WHEN (SELECT count(*) FROM idx) = 0 THEN 0.0 ELSE MKT_vol_10 END AS MKT_vol_10
FROM o
"""

TREND_AND_VOLATILITY_SQL = "WITH e AS (" + EMA_LINES_SQL + "), clean AS (" + CLEAN_BARS_SQL + """), v AS (
    SELECT symbol, date, close, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS ret FROM clean
), v2 AS (
    SELECT symbol, date, close, """ + _roll("stddev_samp", "ret", 20) + """ AS Volatility_20 FROM v
), v3 AS (
    SELECT *, Volatility_20 / (""" + _roll("avg", "Volatility_20", 100) + """ + 1e-9) AS Vol_regime FROM v2
)
SELECT v3.symbol, v3.date, (e.EMA_21 - e.EMA_50) / (v3.close + 1e-9) AS Trend_strength, v3.Volatility_20, v3.Vol_regime
FROM v3 JOIN e ON v3.symbol = e.symbol AND v3.date = e.date
"""

SIGNIFICANT_MOVE_LABELS_SQL = "WITH a AS (" + AVERAGE_TRUE_RANGE_SQL + "), clean AS (" + CLEAN_BARS_SQL + """), x AS (
    SELECT c.symbol, c.date, c.close, a.ATR_pct, lead(c.close) OVER (PARTITION BY c.symbol ORDER BY c.date) AS nxt
    FROM clean c JOIN a ON c.symbol = a.symbol AND c.date = a.date
)
SELECT symbol, date,
    CASE WHEN ATR_pct IS NOT NULL AND nxt IS NOT NULL
        AND abs((nxt - close) / nullif(close + 1e-9, 0)) > greatest(0.7 * ATR_pct, 0.001)
        THEN CASE WHEN nxt > close THEN 1 ELSE 0 END END AS target
FROM x
"""

_ALL_INDICATORS = (
    "WITH clean AS (" + CLEAN_BARS_SQL + "), ma AS (" + MOVING_AVERAGES_SQL + "), rs AS (" + RSI_SQL + "), mc AS (" + MACD_SQL
    + "), tr AS (" + AVERAGE_TRUE_RANGE_SQL + "), bb AS (" + BOLLINGER_BANDS_SQL + "), vr AS (" + VOLUME_RATIOS_SQL
    + "), dx AS (" + DIRECTIONAL_INDEX_SQL + "), st AS (" + STOCHASTIC_SQL + "), wr AS (" + WILLIAMS_R_SQL
    + "), cc AS (" + COMMODITY_CHANNEL_SQL + "), ic AS (" + ICHIMOKU_SQL + "), ob AS (" + ON_BALANCE_VOLUME_SQL + """),
allind AS (
    SELECT clean.*, ma.SMA_20, ma.SMA_50, ma.SMA_200, rs.RSI_14, mc.MACD, mc.MACD_sig, mc.MACD_hist, tr.ATR_pct,
        bb.BB_upper, bb.BB_lower, bb.BB_pos, bb.BB_squeeze, vr.Vol_SMA20, vr.Vol_ratio, dx.ADX, dx.DI_plus, dx.DI_minus,
        st.STOCH_k, st.STOCH_d, wr.WILLR, cc.CCI, ic.ICH_cloud_pos, ob.OBV_slope,
        row_number() OVER (PARTITION BY clean.symbol ORDER BY clean.date DESC) AS back
    FROM clean
    JOIN ma USING (symbol, date) JOIN rs USING (symbol, date) JOIN mc USING (symbol, date) JOIN tr USING (symbol, date)
    JOIN bb USING (symbol, date) JOIN vr USING (symbol, date) JOIN dx USING (symbol, date) JOIN st USING (symbol, date)
    JOIN wr USING (symbol, date) JOIN cc USING (symbol, date) JOIN ic USING (symbol, date) JOIN ob USING (symbol, date)
)"""
)

LATEST_SNAPSHOT_SQL = _ALL_INDICATORS + """
SELECT symbol, date, round(close, 2) AS current_price, round(RSI_14, 2) AS rsi, round(MACD, 4) AS macd,
    round(SMA_20, 2) AS sma_20, round(SMA_50, 2) AS sma_50, round(SMA_200, 2) AS sma_200, round(BB_pos, 2) AS bb_pos,
    BB_squeeze AS bb_squeeze, round(Vol_ratio, 2) AS vol_ratio, round(ATR_pct, 4) AS atr_pct, round(ADX, 2) AS adx,
    round(STOCH_k, 2) AS stoch_k, round(WILLR, 2) AS willr, round(CCI, 2) AS cci, ICH_cloud_pos AS ich_cloud_pos,
    round(OBV_slope, 0) AS obv_slope
FROM allind WHERE back = 1
"""

CHART_SERIES_SQL = _ALL_INDICATORS + """
SELECT symbol, date, CAST(open AS FLOAT) AS open, CAST(high AS FLOAT) AS high, CAST(low AS FLOAT) AS low,
    CAST(close AS FLOAT) AS close, volume, CAST(SMA_20 AS FLOAT) AS SMA_20, CAST(SMA_50 AS FLOAT) AS SMA_50,
    CAST(SMA_200 AS FLOAT) AS SMA_200, CAST(BB_upper AS FLOAT) AS BB_upper, CAST(BB_lower AS FLOAT) AS BB_lower,
    CAST(RSI_14 AS FLOAT) AS RSI_14, CAST(STOCH_k AS FLOAT) AS STOCH_k, CAST(STOCH_d AS FLOAT) AS STOCH_d,
    CAST(MACD AS FLOAT) AS MACD, CAST(MACD_sig AS FLOAT) AS MACD_sig, CAST(MACD_hist AS FLOAT) AS MACD_hist,
    CAST(Vol_SMA20 AS FLOAT) AS Vol_SMA20, CAST(ADX AS FLOAT) AS ADX, CAST(DI_plus AS FLOAT) AS DI_plus,
    CAST(DI_minus AS FLOAT) AS DI_minus
FROM allind WHERE back <= 520
"""

_CALENDAR = """CAST(isodow(date) - 1 AS INTEGER) AS Day_of_week, CAST(month(date) AS INTEGER) AS Month,
    CAST(quarter(date) AS INTEGER) AS Quarter, CAST(weekofyear(date) AS INTEGER) AS Week_of_year,
    CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS Is_month_start,
    CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS Is_month_end,
    CASE WHEN date = last_day(date) AND month(date) % 3 = 0 THEN 1 ELSE 0 END AS Is_quarter_end"""

_CALENDAR_COLUMNS = ["Day_of_week", "Month", "Quarter", "Week_of_year", "Is_month_start", "Is_month_end", "Is_quarter_end"]

_FEATURE_PIECES = {
    "ma": MOVING_AVERAGES_SQL, "em": EMA_LINES_SQL, "rs": RSI_SQL, "mc": MACD_SQL, "bb": BOLLINGER_BANDS_SQL,
    "tr": AVERAGE_TRUE_RANGE_SQL, "vr": VOLUME_RATIOS_SQL, "ob": ON_BALANCE_VOLUME_SQL, "vw": VWAP_DISTANCE_SQL,
    "rr": RETURNS_AND_ROC_SQL, "pc": PRICE_CHANNELS_SQL, "cs": CANDLE_SHAPE_SQL, "st": STOCHASTIC_SQL,
    "wr": WILLIAMS_R_SQL, "cc": COMMODITY_CHANNEL_SQL, "dx": DIRECTIONAL_INDEX_SQL, "ic": ICHIMOKU_SQL,
    "tv": TREND_AND_VOLATILITY_SQL, "bg": BREAKOUTS_AND_GAPS_SQL, "mk": MARKET_CONTEXT_SQL, "rl": RELATIVE_TO_MARKET_SQL,
}

FEATURE_TABLE_FULL_SQL = (
    "WITH clean AS (" + CLEAN_BARS_SQL + "), "
    + ", ".join(f"{alias} AS ({sql})" for alias, sql in _FEATURE_PIECES.items())
    + """
SELECT symbol, date, """ + ", ".join(f for f in FULL_FEATURES if f not in _CALENDAR_COLUMNS) + ", " + _CALENDAR + """
FROM clean """ + " ".join(f"JOIN {alias} USING (symbol, date)" for alias in _FEATURE_PIECES) + "\n"
)

INCREMENTAL_REFRESH_SQL = "WITH f AS (" + FEATURE_TABLE_FULL_SQL + """)
SELECT * FROM f WHERE date > (SELECT max(date) FROM daily_bars) - 28
"""

# The dashboard profile: no market columns; 1e-9 added to the ATR-ratio and VWAP denominators.
_TWO_DAY_PIECES = {k: v for k, v in _FEATURE_PIECES.items() if k not in ("mk", "rl", "tr", "vw")}
_TWO_DAY_PIECES["tr"] = AVERAGE_TRUE_RANGE_SQL.replace(
    "atr / nullif(CASE WHEN count(atr) OVER w20 = 20 THEN avg(atr) OVER w20 END, 0) AS ATR_ratio",
    "atr / nullif(CASE WHEN count(atr) OVER w20 = 20 THEN avg(atr) OVER w20 END + 1e-9, 0) AS ATR_ratio",
)
_TWO_DAY_PIECES["vw"] = VWAP_DISTANCE_SQL.replace(
    "(close - tpv / nullif(vv, 0)) / nullif(close, 0)", "(close - tpv / nullif(vv + 1e-9, 0)) / nullif(close + 1e-9, 0)"
)

FEATURE_TABLE_TWO_DAY_SQL = (
    "WITH clean AS (" + CLEAN_BARS_SQL + "), "
    + ", ".join(f"{alias} AS ({sql})" for alias, sql in _TWO_DAY_PIECES.items())
    + """
SELECT symbol, date, """ + ", ".join(
        f for f in FULL_FEATURES if f not in _CALENDAR_COLUMNS and not f.startswith(("MKT_", "Rel_", "Beta_", "Corr_"))
    ) + ", " + _CALENDAR + """
FROM clean """ + " ".join(f"JOIN {alias} USING (symbol, date)" for alias in _TWO_DAY_PIECES) + "\n"
)

# The prototype profile recomputes its features from bars of 2018 to 2023 only.
_BASIC_BARS_SQL = "SELECT * FROM (" + CLEAN_BARS_SQL + ") WHERE date BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'"


def _on_basic_bars(sql: str) -> str:
    return sql.replace(CLEAN_BARS_SQL, _BASIC_BARS_SQL)


FEATURE_TABLE_BASIC_SQL = (
    "WITH RECURSIVE clean AS (" + _BASIC_BARS_SQL + "), rs AS (" + _on_basic_bars(RSI_SQL) + "), mc AS ("
    + _on_basic_bars(MACD_SQL) + "), ma AS (" + _on_basic_bars(MOVING_AVERAGES_SQL) + "), bb AS ("
    + _on_basic_bars(BOLLINGER_BANDS_SQL) + """),
n20 AS (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS k,
        """ + _seed_avg("close", 20) + """ AS a20 FROM clean
), e20 AS (
    SELECT symbol, k, date, CAST(NULL AS DOUBLE) AS e FROM n20 WHERE k = 1
    UNION ALL
    SELECT n.symbol, n.k, n.date, """ + _step("e", "n.close", 20, "n.a20", 2.0 / 21) + """
    FROM e20 AS r JOIN n20 AS n ON n.symbol = r.symbol AND n.k = r.k + 1
), f AS (
    SELECT clean.symbol, clean.date, rs.RSI_14 AS RSI, mc.MACD, ma.SMA_20, ma.SMA_50, e20.e AS EMA_20, bb.BB_upper,
        bb.BB_lower, clean.volume AS Volume, CAST(isodow(clean.date) - 1 AS INTEGER) AS Day_of_week,
        CAST(month(clean.date) AS INTEGER) AS Month,
        CASE WHEN lead(clean.close) OVER (PARTITION BY clean.symbol ORDER BY clean.date) > clean.close THEN 1 ELSE 0 END AS Target
    FROM clean JOIN rs USING (symbol, date) JOIN mc USING (symbol, date) JOIN ma USING (symbol, date)
        JOIN bb USING (symbol, date) JOIN e20 USING (symbol, date)
)
SELECT * FROM f WHERE RSI IS NOT NULL AND MACD IS NOT NULL AND SMA_20 IS NOT NULL AND SMA_50 IS NOT NULL
    AND EMA_20 IS NOT NULL AND BB_upper IS NOT NULL AND BB_lower IS NOT NULL
"""
)

HOLDOUT_SPLIT_SQL = "WITH b AS (" + FEATURE_TABLE_BASIC_SQL + """), r AS (
    SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS i, count(*) OVER (PARTITION BY symbol) AS n FROM b
)
SELECT symbol, date, CASE WHEN i >= n - ceil(n * CAST(0.2 AS DOUBLE)) THEN 'test' ELSE 'train' END AS split FROM r
"""
