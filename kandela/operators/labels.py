"""Direction labels and time-ordered splits, per symbol.

Splits number each symbol's labelled rows by date; training rows always precede
validation rows, which precede test rows. All counts come from windows partitioned by
symbol, so no symbol's split depends on another symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.numeric import EPS, div, flag
from kandela.operators.windows import by_symbol, following

TRAIN_FRACTION = 0.70
TRAIN_VAL_FRACTION = 0.85
MIN_LABELLED = 300
MIN_SPLIT_ROWS = (200, 40, 40)


def label_significant_move(df: DataFrame, horizon: int = 1, mult: float = 0.7, floor: float = 0.001) -> DataFrame:
    """Add ``target``: the next close's direction, only for moves beyond a volatility floor.

    With ``r = (next - close)/(close + 1e-9)``, target is ``next > close`` when ATR_pct
    is known, the next close exists and ``|r| > max(mult*ATR_pct, floor)``; else NULL.
    Needs ``close`` and ``ATR_pct``.
    """
    nxt = following("close", horizon)
    df = df.withColumn("_next_close", nxt)
    r = div(F.col("_next_close") - F.col("close"), F.col("close") + EPS)
    atr = F.col("ATR_pct")
    known = atr.isNotNull() & F.col("_next_close").isNotNull()
    big = F.abs(r) > F.greatest(F.lit(mult) * atr, F.lit(floor))
    target = F.when(known & big, (F.col("_next_close") > F.col("close")).cast("int"))
    return df.withColumn("target", target).drop("_next_close")


def label_direction(df: DataFrame) -> DataFrame:
    """Add ``target_2d`` (close two rows on strictly higher; NULL on the last two rows)
    and ``target_next`` (next close strictly higher, the last row labelled 0)."""
    two = following("close", 2)
    one = following("close", 1)
    return df.withColumns(
        {
            "target_2d": F.when(two.isNotNull(), (two > F.col("close")).cast("int")),
            "target_next": flag(one > F.col("close")),
        }
    )


def chrono_split(
    rows: DataFrame,
    latest_col: str | None = None,
    train: float = TRAIN_FRACTION,
    train_val: float = TRAIN_VAL_FRACTION,
    min_rows: int = MIN_LABELLED,
    min_split: tuple[int, int, int] = MIN_SPLIT_ROWS,
) -> DataFrame:
    """Split each symbol's labelled rows (non-NULL ``target``) into train, val and test.

    Labelled row i of n (by date, from 0) is train while ``i < floor(n*train)``, val while
    ``i < floor(n*train_val)``, else test; both products are taken in doubles. Symbols
    with fewer than ``min_rows`` labelled rows or too small splits get no rows. When
    ``latest_col`` names a boolean column flagging each symbol's last bar, that row is
    kept as split ``latest`` with a NULL target. Unlabelled rows are dropped; extra
    columns are kept.

    One pass of windows over the symbol's rows: positions among labelled rows are running
    counts of the target, so no union or join is needed to add the latest bars.
    """
    w = by_symbol()
    pos = F.count("target").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1
    total = F.count("target").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    df = rows.withColumns({"_i": pos, "_n": total})
    n_train = F.floor(F.col("_n").cast("double") * F.lit(train))
    n_trval = F.floor(F.col("_n").cast("double") * F.lit(train_val))
    df = df.withColumns({"_ntr": n_train, "_ntv": n_trval})
    ok = (
        (F.col("_n") >= min_rows)
        & (F.col("_ntr") >= min_split[0])
        & ((F.col("_ntv") - F.col("_ntr")) >= min_split[1])
        & ((F.col("_n") - F.col("_ntv")) >= min_split[2])
    )
    labelled = F.col("target").isNotNull()
    latest = (F.col(latest_col) & ~labelled) if latest_col else F.lit(False)
    split = (
        F.when(latest, F.lit("latest"))
        .when(F.col("_i") < F.col("_ntr"), F.lit("train"))
        .when(F.col("_i") < F.col("_ntv"), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    kept = df.filter(ok & (labelled | latest)).withColumn("split", split)
    return kept.drop("_i", "_n", "_ntr", "_ntv")


def split_sizes(labelled: DataFrame, train: float = TRAIN_FRACTION, train_val: float = TRAIN_VAL_FRACTION) -> DataFrame:
    """Per symbol: labelled rows and the train, val and test sizes the split rule gives."""
    counts = labelled.filter(F.col("target").isNotNull()).groupBy("symbol").agg(F.count("*").alias("n_labelled"))
    ntr = F.floor(F.col("n_labelled").cast("double") * F.lit(train))
    ntv = F.floor(F.col("n_labelled").cast("double") * F.lit(train_val))
    return counts.select(
        "symbol",
        "n_labelled",
        ntr.alias("n_train"),
        (ntv - ntr).alias("n_val"),
        (F.col("n_labelled") - ntv).alias("n_test"),
    )


def holdout_split(df: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: the last ``ceil(n*test_fraction)`` rows of each symbol are test."""
    sym = Window.partitionBy("symbol")
    df = df.withColumns({"_i": F.row_number().over(by_symbol()) - 1, "_n": F.count(F.lit(1)).over(sym)})
    n_test = F.ceil(F.col("_n").cast("double") * F.lit(test_fraction))
    split = F.when(F.col("_i") >= F.col("_n") - n_test, F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("split", split).drop("_i", "_n")


def walk_forward_folds(split_rows: DataFrame, k: int = 5) -> DataFrame:
    """Expanding-window folds over each symbol's labelled (non-latest) rows.

    With n rows and ``t = n div (k+1)``, fold f tests rows ``s <= i < s+t`` where
    ``s = n-(k-f)*t`` and trains on every row before s. Later rows are absent from the
    fold. Each row fans out to at most k folds, a constant factor.
    """
    rows = split_rows.filter(F.col("split") != "latest")
    sym = Window.partitionBy("symbol")
    rows = rows.withColumns({"_i": F.row_number().over(by_symbol()) - 1, "_n": F.count(F.lit(1)).over(sym)})
    rows = rows.withColumn("_t", F.floor(F.col("_n") / F.lit(k + 1)))
    rows = rows.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    s = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_t")
    role = F.when(F.col("_i") < s, F.lit("train")).when(F.col("_i") < s + F.col("_t"), F.lit("test"))
    return rows.withColumn("role", role).filter(F.col("role").isNotNull()).drop("_i", "_n", "_t")
