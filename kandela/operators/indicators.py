"""Technical indicators for every symbol at once.

``add_indicators`` adds all price and volume indicators to clean bars in a fixed number
of window layers partitioned by symbol. Queries that need a few indicators select them
from its output; Catalyst prunes the window expressions and smoothing layers that the
selection does not reference, so a narrow query does not pay for the full table.

Conventions: windows end at the current row and are NULL unless complete; offsets count
rows; every division is NULL on a zero or missing divisor; a comparison with a missing
side gives flag 0. Exponential and Wilder smoothing come from ``recurrence.smooth``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.functions.numeric import EPS, div, flag, positive_part
from kandela.operators.recurrence import Smoothing, ema, smooth, wilder
from kandela.operators.windows import bar_count, by_symbol, cumulative, over, previous, roll, rows_frame, running, trailing

RETURN_LAGS = [1, 2, 3, 5, 10, 20]
ROC_LAGS = [5, 10, 20]
SMA_LENGTHS = [10, 20, 50, 200]
EMA_LENGTHS = [9, 21, 50]
RSI_LENGTHS = [7, 14, 21]
CHANNELS = {10: ("High_10", "Low_10"), 20: ("High_20", "Low_20"), 252: ("High_52w", "Low_52w")}
POSITIONS = {10: "Pos_10", 20: "Pos_20", 252: "Pos_52w"}

# Defaults for symbols too short for an indicator: stochastic 50, Williams -50, CCI 0,
# ADX and both DIs 25 (fewer than 14 bars); Ichimoku lines equal the close (fewer than 52).
SHORT_HISTORY_OSCILLATOR = 14
SHORT_HISTORY_ICHIMOKU = 52


def _window_layer(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns(exprs)


def continued_sum(expr: str, state_col: str) -> F.Column:
    """A running sum over a refresh frame that continues the stored total.

    The frame holds stored tail rows (``_new`` false) and new rows; the stored total
    replaces the sum over the tail rows.
    """
    frame_sum = running("sum", expr)
    tail_sum = F.expr(f"sum(CASE WHEN NOT _new THEN {expr} END) {over(frame=rows_frame(None, None))}")
    return frame_sum - F.coalesce(tail_sum, F.lit(0.0)) + F.col(state_col)


def add_price_windows(df: DataFrame, continuing: bool = False) -> DataFrame:
    """Row offsets, trailing statistics, channels and running sums over the bars."""
    df = df.withColumn("_tp", (F.col("high") + F.col("low") + F.col("close")) / 3.0)
    w_prev20 = by_symbol().rowsBetween(-20, -1)
    exprs = {
        "_nbars": bar_count(),
        "_next1": F.lead("close", 1).over(by_symbol()),
        "_next2": F.lead("close", 2).over(by_symbol()),
        "_std20": roll(F.stddev_pop, "close", 20),
        "_prev_hi20": F.when(F.count("high").over(w_prev20) == 20, F.max("high").over(w_prev20)),
        "_prev_lo20": F.when(F.count("low").over(w_prev20) == 20, F.min("low").over(w_prev20)),
        "Vol_SMA20": roll(F.avg, "volume", 20),
        "_cum_tpv": running("sum", "_tp * volume"),
        "_cum_v": running("sum", "volume"),
        "_tp_list": F.when(F.count("_tp").over(trailing(14)) == 14, F.collect_list("_tp").over(trailing(14))),
    }
    if continuing:
        exprs["_cum_tpv"] = continued_sum("_tp * volume", "_st__cum_tpv")
        exprs["_cum_v"] = continued_sum("CAST(volume AS DOUBLE)", "_st__cum_v")
    for k in RETURN_LAGS:
        if k != 1:
            exprs[f"_c{k}"] = previous("close", k)
    for n in SMA_LENGTHS:
        exprs[f"SMA_{n}"] = roll(F.avg, "close", n)
    for n, (hi, lo) in CHANNELS.items():
        exprs[hi] = roll(F.max, "high", n)
        exprs[lo] = roll(F.min, "low", n)
    for n in [9, 14, 26, 52]:
        exprs[f"_hi{n}"] = roll(F.max, "high", n)
        exprs[f"_lo{n}"] = roll(F.min, "low", n)
    return _window_layer(df, exprs)


def add_bar_arithmetic(df: DataFrame, eps_denominators: bool = False) -> DataFrame:
    """Indicators that are row arithmetic on the first window layer."""
    c = F.col
    close, high, low, open_ = c("close"), c("high"), c("low"), c("open")
    exprs = {}
    for k in ROC_LAGS:
        exprs[f"ROC_{k}"] = F.lit(100.0) * div(close - c(f"_c{k}"), c(f"_c{k}"))
    for k in RETURN_LAGS:
        exprs[f"Return_{k}d"] = div(close, c(f"_c{k}")) - 1.0
    d = close - c("_c1")
    exprs.update(
        {
            "_obv_step": F.when(c("_c1").isNull(), c("volume").cast("double")).otherwise(
                F.signum(d) * c("volume").cast("double")
            ),
            "BB_mid": c("SMA_20"),
            "BB_upper": c("SMA_20") + 2.0 * c("_std20"),
            "BB_lower": c("SMA_20") - 2.0 * c("_std20"),
            "Body": div(close - open_, open_ + EPS),
            "Shadow_up": div(high - F.greatest(close, open_), open_ + EPS),
            "Shadow_dn": div(F.least(close, open_) - low, open_ + EPS),
            "Higher_high": flag(high > c("_h1")),
            "Lower_low": flag(low < c("_l1")),
            "_stoch_raw": F.lit(100.0) * div(close - c("_lo14"), c("_hi14") - c("_lo14")),
            "WILLR": F.lit(100.0) * (div(close - c("_lo14"), c("_hi14") - c("_lo14")) - 1.0),
            "_tp_mean": F.aggregate(c("_tp_list"), F.lit(0.0), lambda acc, x: acc + x) / 14.0,
            "TENKAN": (c("_hi9") + c("_lo9")) / 2.0,
            "KIJUN": (c("_hi26") + c("_lo26")) / 2.0,
            "_span_b_now": (c("_hi52") + c("_lo52")) / 2.0,
            "Breakout_20": flag(close > c("_prev_hi20")),
            "Breakdown_20": flag(close < c("_prev_lo20")),
            "Gap_pct": div(open_ - c("_c1"), c("_c1") + EPS),
            "Vol_ratio": div(c("volume"), c("Vol_SMA20") + EPS),
        }
    )
    if eps_denominators:
        exprs["VWAP_dist"] = div(close - div(c("_cum_tpv"), c("_cum_v") + EPS), close + EPS)
    else:
        exprs["VWAP_dist"] = div(close - div(c("_cum_tpv"), c("_cum_v")), close)
    for n, (hi, lo) in CHANNELS.items():
        exprs[POSITIONS[n]] = div(close - c(lo), c(hi) - c(lo) + EPS)
    df = df.withColumns(exprs)
    body = F.abs(c("Body"))
    return df.withColumns(
        {
            "BB_width": div(c("BB_upper") - c("BB_lower"), c("BB_mid")),
            "BB_pos": div(close - c("BB_lower"), c("BB_upper") - c("BB_lower") + EPS),
            "Body_ratio": div(body, c("Shadow_up") + c("Shadow_dn") + body + EPS),
            "_tp_mad": F.aggregate(
                c("_tp_list"), F.lit(0.0), lambda acc, x: acc + F.abs(x - c("_tp_mean"))
            )
            / 14.0,
            "_span_a_now": (c("TENKAN") + c("KIJUN")) / 2.0,
        }
    ).withColumn("CCI", div(c("_tp") - c("_tp_mean"), F.lit(0.015) * c("_tp_mad")))


def smoothing_specs(extra_ema: tuple[int, ...] = ()) -> list:
    specs = [ema(f"EMA_{n}", "close", n) for n in EMA_LENGTHS]
    specs += [ema("_ema12", "close", 12), ema("_ema26", "close", 26)]
    specs += [ema(f"EMA_{n}", "close", n) for n in extra_ema if n not in EMA_LENGTHS]
    for n in RSI_LENGTHS:
        specs += [wilder(f"_g{n}", "_gain", n), wilder(f"_l{n}", "_loss", n)]
    specs += [wilder("ATR", "_tr", 14), wilder("_spdm", "_pdm", 14), wilder("_smdm", "_mdm", 14)]
    return specs


def add_smoothing_inputs(df: DataFrame) -> DataFrame:
    """One-row offsets and the inputs of the smoothed indicators: true range, gains and
    losses of the close, and directional movement."""
    c = F.col
    df = df.withColumns({"_c1": previous("close", 1), "_h1": previous("high", 1), "_l1": previous("low", 1)})
    close, high, low = c("close"), c("high"), c("low")
    d = close - c("_c1")
    up, dn = high - c("_h1"), c("_l1") - low
    both = up.isNotNull() & dn.isNotNull()
    return df.withColumns(
        {
            "_tr": F.greatest(high - low, F.abs(high - c("_c1")), F.abs(low - c("_c1"))),
            "_gain": positive_part(d),
            "_loss": positive_part(-d),
            "_pdm": F.when(both, F.when((up > dn) & (up > 0), up).otherwise(F.lit(0.0))),
            "_mdm": F.when(both, F.when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0))),
        }
    )


def continue_specs(df: DataFrame, specs: list) -> tuple[DataFrame, list]:
    """Specs that resume from stored values in a refresh frame.

    On the row holding the stored state (``_seed``) the input is the stored output, with a
    seed length of 1, so the output there equals the stored value; new rows feed the real
    input; earlier tail rows feed nothing. The recurrence then continues exactly.
    """
    inputs, resumed = {}, []
    for s in specs:
        name = f"_ci_{s.out}"
        inputs[name] = F.expr(f"CASE WHEN _seed THEN `_st_{s.out}` WHEN _new THEN `{s.source}` END")
        resumed.append(Smoothing(s.out, name, 1, s.alpha))
    return df.withColumns(inputs), resumed


def add_smoothed(
    df: DataFrame, extra_ema: tuple[int, ...] = (), extra_smoothing: list | None = None, continuing: bool = False
) -> DataFrame:
    """EMAs, RSI, MACD and its signal, ATR, the directional indicators and ADX.

    Both smoothing passes run while rows are still narrow (keys, bars and smoothing
    inputs), so their window layers and sorts copy few columns.
    """
    c = F.col
    specs = smoothing_specs(extra_ema) + list(extra_smoothing or [])
    df = add_smoothing_inputs(df)
    if continuing:
        df, specs = continue_specs(df, specs)
    df = smooth(df, specs)
    df = df.withColumns(
        {
            "MACD": c("_ema12") - c("_ema26"),
            "ATR_pct": div(c("ATR"), c("close")),
            "DI_plus": F.lit(100.0) * div(c("_spdm"), c("ATR")),
            "DI_minus": F.lit(100.0) * div(c("_smdm"), c("ATR")),
            **{f"RSI_{n}": F.lit(100.0) * div(c(f"_g{n}"), c(f"_g{n}") + c(f"_l{n}")) for n in RSI_LENGTHS},
        }
    )
    df = df.withColumn(
        "_dx", F.lit(100.0) * div(F.abs(c("DI_plus") - c("DI_minus")), c("DI_plus") + c("DI_minus"))
    )
    second = [ema("MACD_sig", "MACD", 9), wilder("ADX", "_dx", 14)]
    if continuing:
        df, second = continue_specs(df, second)
    return smooth(df, second)


def add_indicators(
    bars: DataFrame,
    eps_denominators: bool = False,
    extra_ema: tuple[int, ...] = (),
    extra_smoothing: list | None = None,
    continuing: bool = False,
) -> DataFrame:
    """Add every technical indicator column to clean bars ``(symbol, date, OHLCV)``.

    ``eps_denominators`` adds 1e-9 to the ATR-ratio and VWAP denominators, as the
    dashboard's training profile does. ``extra_smoothing`` lets callers add their own
    smoothing specs to the first smoothing pass (the market RSI uses it).
    ``continuing`` computes a refresh frame (see ``plans.refresh``): smoothing and running
    sums resume from the stored ``_st_*`` columns instead of starting at the first row.
    """
    c = F.col
    df = add_smoothed(bars, extra_ema, extra_smoothing, continuing)
    df = add_bar_arithmetic(add_price_windows(df, continuing), eps_denominators)
    if continuing:
        # Stored tail rows keep their stored ATR for the trailing ATR mean.
        df = df.withColumn("_atr_w", F.expr("CASE WHEN _new THEN ATR ELSE _tail_ATR END"))
        atr_mean = roll(F.avg, "_atr_w", 20)
    else:
        atr_mean = roll(F.avg, "ATR", 20)
    obv = continued_sum("_obv_step", "_st_OBV") if continuing else running("sum", "_obv_step")
    df = df.withColumns(
        {
            "OBV": obv,
            "Volatility_20": roll(F.stddev_samp, "Return_1d", 20),
            "_bbw_mean": roll(F.avg, "BB_width", 20),
            "_volsma_mean5": roll(F.avg, "Vol_SMA20", 5),
            "STOCH_k": roll(F.avg, "_stoch_raw", 3),
            "SENKOU_A": previous("_span_a_now", 26),
            "SENKOU_B": previous("_span_b_now", 26),
            "RSI_diff": c("RSI_14") - previous("RSI_14", 1),
            "ATR_ratio": div(c("ATR"), atr_mean + EPS) if eps_denominators else div(c("ATR"), atr_mean),
        }
    )
    df = df.withColumns(
        {
            "BB_squeeze": flag(c("BB_width") < c("_bbw_mean")),
            "Vol_SMA_ratio": div(c("Vol_SMA20"), c("_volsma_mean5") + EPS),
            "Trend_strength": div(c("EMA_21") - c("EMA_50"), c("close") + EPS),
            "MACD_hist": c("MACD") - c("MACD_sig"),
            "MACD_cross": flag(c("MACD") > c("MACD_sig")),
        }
    )
    df = df.withColumns(
        {
            "OBV_slope": c("OBV") - previous("OBV", 5),
            "STOCH_d": roll(F.avg, "STOCH_k", 3),
            "Vol_regime": div(c("Volatility_20"), roll(F.avg, "Volatility_20", 100) + EPS),
        }
    )
    short = c("_nbars") < SHORT_HISTORY_OSCILLATOR
    very_short = c("_nbars") < SHORT_HISTORY_ICHIMOKU
    df = df.withColumns(
        {
            "STOCH_k": F.when(short, F.lit(50.0)).otherwise(c("STOCH_k")),
            "STOCH_d": F.when(short, F.lit(50.0)).otherwise(c("STOCH_d")),
            "WILLR": F.when(short, F.lit(-50.0)).otherwise(c("WILLR")),
            "CCI": F.when(short, F.lit(0.0)).otherwise(c("CCI")),
            "ADX": F.when(short, F.lit(25.0)).otherwise(c("ADX")),
            "DI_plus": F.when(short, F.lit(25.0)).otherwise(c("DI_plus")),
            "DI_minus": F.when(short, F.lit(25.0)).otherwise(c("DI_minus")),
            "TENKAN": F.when(very_short, c("close")).otherwise(c("TENKAN")),
            "KIJUN": F.when(very_short, c("close")).otherwise(c("KIJUN")),
            "SENKOU_A": F.when(very_short, c("close")).otherwise(c("SENKOU_A")),
            "SENKOU_B": F.when(very_short, c("close")).otherwise(c("SENKOU_B")),
        }
    )
    return df.withColumns(
        {
            "ADX_trend": flag(c("ADX") > 25),
            "ICH_cloud_pos": flag(c("close") > F.greatest(c("SENKOU_A"), c("SENKOU_B"))),
        }
    )


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Weekday (Monday 0), month, quarter, ISO week and calendar-day boundary flags."""
    d = F.col(date_col)
    is_month_end = d == F.last_day(d)
    return df.withColumns(
        {
            "Day_of_week": F.weekday(d),
            "Month": F.month(d),
            "Quarter": F.quarter(d),
            "Week_of_year": F.weekofyear(d),
            "Is_month_start": flag(F.dayofmonth(d) == 1),
            "Is_month_end": flag(is_month_end),
            "Is_quarter_end": flag(is_month_end & (F.month(d) % 3 == 0)),
        }
    )


def add_price_changes(df: DataFrame) -> DataFrame:
    """Previous and next close, one-row change and return, and running volume."""
    c = F.col
    df = df.withColumns(
        {
            "prev_close": previous("close", 1),
            "next_close": F.lead("close", 1).over(by_symbol()),
            "volume_cum": F.sum("volume").over(cumulative()),
        }
    )
    return df.withColumns(
        {"close_diff": c("close") - c("prev_close"), "pct_change_1": div(c("close"), c("prev_close")) - 1.0}
    )


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[name for name in df.columns if name.startswith("_")])

