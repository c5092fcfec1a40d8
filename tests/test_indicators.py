"""Indicators against the brute-force definitions, on the small and the odd tables."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from kandela.operators.indicators import add_indicators
from kandela.operators.recurrence import ema, smooth, wilder
from kandela.plans.inputs import clean_bars, raw_bars

INDICATOR_COLUMNS = [
    "SMA_10", "SMA_20", "SMA_50", "SMA_200", "EMA_9", "EMA_21", "EMA_50",
    "RSI_7", "RSI_14", "RSI_21", "RSI_diff", "MACD", "MACD_sig", "MACD_hist", "MACD_cross",
    "BB_mid", "BB_upper", "BB_lower", "BB_width", "BB_pos", "BB_squeeze",
    "ATR", "ATR_pct", "ATR_ratio", "Vol_SMA20", "Vol_ratio", "Vol_SMA_ratio", "OBV", "OBV_slope", "VWAP_dist",
    "ROC_5", "ROC_10", "ROC_20", "Return_1d", "Return_2d", "Return_3d", "Return_5d", "Return_10d", "Return_20d",
    "High_10", "Low_10", "High_20", "Low_20", "High_52w", "Low_52w", "Pos_10", "Pos_20", "Pos_52w",
    "Body", "Shadow_up", "Shadow_dn", "Body_ratio", "Higher_high", "Lower_low",
    "STOCH_k", "STOCH_d", "WILLR", "CCI", "DI_plus", "DI_minus", "ADX", "ADX_trend",
    "TENKAN", "KIJUN", "SENKOU_A", "SENKOU_B", "ICH_cloud_pos",
    "Trend_strength", "Volatility_20", "Vol_regime", "Breakout_20", "Breakdown_20", "Gap_pct",
]


def _as_pandas(df):
    pdf = df.toPandas()
    pdf["date"] = pd.to_datetime(pdf["date"]).dt.date
    return pdf


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_bars_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = brute.clean_bars(_as_pandas(raw_bars(spark, data_dir)))
    actual = _as_pandas(clean_bars(spark, data_dir))
    assert not brute.compare(expected, actual, ["symbol", "date"], ["open", "high", "low", "close", "volume"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_indicators_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = clean_bars(spark, data_dir)
    expected = brute.indicators(_as_pandas(bars))
    actual = _as_pandas(add_indicators(bars).select("symbol", "date", *INDICATOR_COLUMNS))
    problems = brute.compare(expected, actual, ["symbol", "date"], INDICATOR_COLUMNS, rel=1e-6)
    assert not problems, "\n".join(problems)


def test_smoothing_literal_cases(spark):
    closes = [10.0, 11.0, 12.0, 11.0, 16.0]
    df = spark.createDataFrame([("S", i, c) for i, c in enumerate(closes)], "symbol string, date int, close double")
    out = smooth(df, [ema("e", "close", 3), wilder("w", "close", 3)]).orderBy("date").collect()
    assert [r.e for r in out][:2] == [None, None]
    assert [round(r.e, 4) for r in out[2:]] == [11.0, 11.0, 13.5]
    assert [round(r.w, 4) for r in out[2:]] == [11.0, 11.0, 12.6667]


def test_smoothing_long_series_many_chunks(spark):
    """A tiny span limit forces many chunks; values must still equal the plain loop."""
    import random

    rng = random.Random(7)
    xs = [None if rng.random() < 0.05 else 100 + rng.gauss(0, 3) for _ in range(700)]
    df = spark.createDataFrame([("S", i, x) for i, x in enumerate(xs)], "symbol string, date int, x double")
    out = smooth(df, [ema("e", "x", 9), wilder("w", "x", 14)], span_limit=3.0).orderBy("date").collect()
    exp_e, exp_w = brute.smooth(xs, 9, 0.2), brute.smooth(xs, 14, 1 / 14)
    for row, e, w in zip(out, exp_e, exp_w):
        for got, want in ((row.e, e), (row.w, w)):
            assert (got is None) == pd.isna(want)
            if got is not None:
                assert abs(got - want) <= 1e-9 * abs(want)


MARKET = ["MKT_ret_1d", "MKT_ret_3d", "MKT_ret_5d", "MKT_rsi_14", "MKT_trend_20_50", "MKT_vol_10", "Rel_5", "Rel_20", "Beta_60", "Corr_20"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_market_context_matches_brute_force(spark, request, folder):
    from kandela.plans.features import indicator_table
    from kandela.plans.inputs import clean_index

    data_dir = request.getfixturevalue(folder)
    bars = clean_bars(spark, data_dir)
    index = clean_index(spark, data_dir)
    expected = brute.market_context(_as_pandas(bars), _as_pandas(index))
    actual = _as_pandas(indicator_table(bars, index, "full").select("symbol", "date", *MARKET))
    problems = brute.compare(expected, actual, ["symbol", "date"], MARKET, rel=1e-6)
    assert not problems, "\n".join(problems)
