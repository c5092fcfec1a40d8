"""Feature tables of the three training profiles.

``full``: 87 features, the market context included. ``two_day``: the 77 features without
market context, with 1e-9 added to the ATR-ratio and VWAP denominators. ``basic``: the
ten prototype features over 2018 to 2023 with a next-day target and incomplete rows
dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.functions.numeric import flag
from kandela.operators.indicators import add_calendar, add_indicators
from kandela.operators.market import (
    MARKET_SMOOTHING,
    add_market_context,
    add_market_inputs,
    attach_index_close,
    zero_market_context,
)
from kandela.operators.windows import following

# Ordered feature list of the full training profile (87 names).
FULL_FEATURES = [
    "RSI_7", "RSI_14", "RSI_21", "RSI_diff",
    "MACD", "MACD_sig", "MACD_hist", "MACD_cross",
    "SMA_10", "SMA_20", "SMA_50", "SMA_200",
    "EMA_9", "EMA_21", "EMA_50",
    "SMA_cross_10_50", "SMA_cross_20_200", "Price_SMA20", "Price_SMA50", "Price_SMA200",
    "BB_upper", "BB_lower", "BB_width", "BB_pos", "BB_squeeze",
    "ATR", "ATR_pct", "ATR_ratio",
    "Vol_ratio", "Vol_SMA_ratio", "OBV", "OBV_slope", "VWAP_dist",
    "ROC_5", "ROC_10", "ROC_20",
    "Return_1d", "Return_2d", "Return_3d", "Return_5d", "Return_10d", "Return_20d",
    "Pos_10", "Pos_20", "Pos_52w",
    "Body", "Shadow_up", "Shadow_dn", "Body_ratio",
    "Higher_high", "Lower_low",
    "STOCH_k", "STOCH_d",
    "WILLR",
    "CCI",
    "ADX", "DI_plus", "DI_minus", "ADX_trend",
    "TENKAN", "KIJUN", "SENKOU_A", "SENKOU_B",
    "ICH_cloud_pos",
    "Trend_strength", "Volatility_20", "Vol_regime", "Breakout_20", "Breakdown_20", "Gap_pct",
    "MKT_ret_1d", "MKT_ret_3d", "MKT_ret_5d", "MKT_rsi_14", "MKT_trend_20_50", "MKT_vol_10",
    "Rel_5", "Rel_20", "Beta_60", "Corr_20",
    "Day_of_week", "Month", "Quarter", "Week_of_year",
    "Is_month_start", "Is_month_end", "Is_quarter_end",
]

MARKET_FEATURES = [
    "MKT_ret_1d", "MKT_ret_3d", "MKT_ret_5d", "MKT_rsi_14", "MKT_trend_20_50", "MKT_vol_10",
    "Rel_5", "Rel_20", "Beta_60", "Corr_20",
]

# The dashboard profile uses the same order without the ten market columns (77 names).
TWO_DAY_FEATURES = [f for f in FULL_FEATURES if f not in MARKET_FEATURES]

BASIC_FEATURES = ["RSI", "MACD", "SMA_20", "SMA_50", "EMA_20", "BB_upper", "BB_lower", "Volume", "Day_of_week", "Month"]
BASIC_START = dt.date(2018, 1, 1)
BASIC_END = dt.date(2023, 12, 31)

PROFILES = ("full", "two_day", "basic")


def add_moving_average_flags(df: DataFrame) -> DataFrame:
    c = F.col
    return df.withColumns(
        {
            "SMA_cross_10_50": flag(c("SMA_10") > c("SMA_50")),
            "SMA_cross_20_200": flag(c("SMA_20") > c("SMA_200")),
            "Price_SMA20": flag(c("close") > c("SMA_20")),
            "Price_SMA50": flag(c("close") > c("SMA_50")),
            "Price_SMA200": flag(c("close") > c("SMA_200")),
        }
    )


def indicator_table(
    bars: DataFrame, index: DataFrame | None = None, profile: str = "full", continuing: bool = False
) -> DataFrame:
    """Clean bars with every indicator, calendar and (full profile) market column added.

    Helper columns start with ``_`` and are kept, so that labels can reuse the next closes;
    callers select what they need and Catalyst prunes the rest. ``continuing`` computes a
    refresh frame that resumes from stored state (see ``plans.refresh``).
    """
    if profile not in ("full", "two_day"):
        raise ValueError(f"unknown profile {profile!r}")
    if profile == "full" and index is not None:
        df, empty = attach_index_close(bars, index)
        if empty:
            df = zero_market_context(add_indicators(df, continuing=continuing))
        else:
            df = add_market_inputs(df)
            df = add_indicators(df, extra_smoothing=MARKET_SMOOTHING, continuing=continuing)
            df = add_market_context(df)
    elif profile == "full":
        df = zero_market_context(add_indicators(bars, continuing=continuing))
    else:
        df = add_indicators(bars, eps_denominators=True, continuing=continuing)
    return add_calendar(add_moving_average_flags(df))


def feature_table(bars: DataFrame, index: DataFrame | None = None, profile: str = "full") -> DataFrame:
    """``(symbol, date)`` and the profile's ordered features, one row per clean bar."""
    if profile == "basic":
        return basic_feature_table(bars)
    names = FULL_FEATURES if profile == "full" else TWO_DAY_FEATURES
    return indicator_table(bars, index, profile).select("symbol", "date", *names)


def basic_feature_table(bars: DataFrame, start: dt.date = BASIC_START, end: dt.date = BASIC_END) -> DataFrame:
    """The prototype's ten features and next-day ``Target`` for bars from start to end.

    History before ``start`` is not used, so every window and smoothing restarts there.
    The last row of each symbol gets target 0; rows with any NULL column are dropped.
    """
    window = bars.filter((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    df = add_calendar(add_indicators(window, extra_ema=(20,)))
    df = df.withColumn("Target", flag(following("close", 1) > F.col("close")))
    out = df.select(
        "symbol",
        "date",
        F.col("RSI_14").alias("RSI"),
        "MACD",
        "SMA_20",
        "SMA_50",
        "EMA_20",
        "BB_upper",
        "BB_lower",
        F.col("volume").alias("Volume"),
        "Day_of_week",
        "Month",
        "Target",
    )
    return out.dropna()
