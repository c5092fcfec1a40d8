"""Benchmark-index context on each stock's own dates.

The index close ``M`` is attached to every bar by exact date (NULL where the index has no
bar), and every market window then runs over the stock's own rows, so a date missing
from the index leaves a NULL inside that stock's windows. ``M'`` is ``M`` carried
forward over such gaps; returns use ``M'``, averages and the RSI use ``M`` itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.functions.numeric import EPS, div, positive_part
from kandela.operators.joins import BROADCAST_ROW_LIMIT, checked_broadcast
from kandela.operators.recurrence import wilder
from kandela.operators.windows import cumulative, previous, roll, trailing

MARKET_COLUMNS = ["MKT_ret_1d", "MKT_ret_3d", "MKT_ret_5d", "MKT_rsi_14", "MKT_trend_20_50", "MKT_vol_10"]
RELATIVE_COLUMNS = ["Rel_5", "Rel_20", "Beta_60", "Corr_20"]
MARKET_SMOOTHING = [wilder("_mg14", "_mgain", 14), wilder("_ml14", "_mloss", 14)]


def attach_index_close(bars: DataFrame, index: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Left-join the index close as ``M`` by date; return ``(bars, index_is_empty)``.

    The index has one row per trading date, so it is broadcast after a row-count check;
    beyond the limit the join shuffles instead.
    """
    side, n = checked_broadcast(index.select("date", F.col("close").alias("M")), max_rows)
    if n == 0:
        return bars.withColumn("M", F.lit(None).cast("double")), True
    return bars.join(side, "date", "left"), False


def add_market_inputs(df: DataFrame) -> DataFrame:
    """Window inputs of the market features, computed before the smoothing pass."""
    df = df.withColumns(
        {
            "_M1": previous("M", 1),
            "_Mf": F.last("M", ignorenulls=True).over(cumulative()),
            "_m20": roll(F.avg, "M", 20),
            "_m50": roll(F.avg, "M", 50),
        }
    )
    d = F.col("M") - F.col("_M1")
    return df.withColumns({"_mgain": positive_part(d), "_mloss": positive_part(-d)})


def add_market_context(df: DataFrame) -> DataFrame:
    """Index returns, RSI, trend and volatility, and the stock's relative measures.

    Needs ``add_market_inputs`` and a smoothing pass with ``MARKET_SMOOTHING``, and the
    stock's ``Return_1d``, ``Return_5d`` and ``Return_20d``.
    """
    c = F.col
    df = df.withColumns({f"_Mf{n}": previous("_Mf", n) for n in [1, 3, 5, 20]})
    df = df.withColumns(
        {
            **{f"MKT_ret_{n}d": div(c("_Mf"), c(f"_Mf{n}")) - 1.0 for n in [1, 3, 5]},
            "MKT_rsi_14": F.lit(100.0) * div(c("_mg14"), c("_mg14") + c("_ml14")),
            "MKT_trend_20_50": F.when(c("_m20") > c("_m50"), F.lit(1.0)).otherwise(F.lit(0.0)),
            "_mret20": div(c("_Mf"), c("_Mf20")) - 1.0,
        }
    )
    rs, rm = c("Return_1d"), c("MKT_ret_1d")
    pair = F.when(rs.isNotNull() & rm.isNotNull(), F.lit(1))
    w60, w20 = trailing(60), trailing(20)
    return df.withColumns(
        {
            "MKT_vol_10": roll(F.stddev_samp, "MKT_ret_1d", 10),
            "Rel_5": c("Return_5d") - c("MKT_ret_5d"),
            "Rel_20": c("Return_20d") - c("_mret20"),
            "Beta_60": F.when(
                F.count(pair).over(w60) == 60,
                div(F.covar_samp(rs, rm).over(w60), F.var_samp(rm).over(w60) + EPS),
            ),
            "Corr_20": F.when(
                F.count(pair).over(w20) == 20,
                div(F.covar_samp(rs, rm).over(w20), F.stddev_samp(rs).over(w20) * F.stddev_samp(rm).over(w20)),
            ),
        }
    )


def zero_market_context(df: DataFrame) -> DataFrame:
    """The empty-index rule: every market and relative column is 0.0."""
    return df.withColumns({name: F.lit(0.0) for name in MARKET_COLUMNS + RELATIVE_COLUMNS})
