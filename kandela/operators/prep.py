"""Per-symbol preparation of the training matrix: imputation, scaling and class weights.

Statistics come from each symbol's training rows only and are attached with windows
partitioned by symbol, which the upstream per-symbol windows already partitioned the
data for, so no join or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.numeric import div

PREP_FEATURES = ["SMA_10", "SMA_20", "SMA_50", "SMA_200", "RSI_14", "MACD", "ATR_pct"]


def _is_train() -> F.Column:
    return F.col("split") == "train"


def impute_median(df: DataFrame, features: list[str] = PREP_FEATURES, fit_on: str = "train") -> DataFrame:
    """Fill NULL and NaN with the symbol's exact median over its ``fit_on`` rows
    (``"train"`` or ``"all"``) and turn infinite values into 0.

    The median ignores NULL and NaN, counts infinite values, averages the two middle
    values for even counts, and is 0 when no value exists.
    """
    sym = Window.partitionBy("symbol")
    fit = _is_train() if fit_on == "train" else F.lit(True)
    filled = {}
    for f in features:
        x = F.col(f)
        usable = F.when(fit & x.isNotNull() & ~F.isnan(x), x)
        med = F.coalesce(F.median(usable).over(sym), F.lit(0.0))
        inf = F.abs(x) == F.lit(float("inf"))
        filled[f] = F.when(x.isNull() | F.isnan(x), med).when(inf, F.lit(0.0)).otherwise(x)
    return df.withColumns(filled)


def standardize(df: DataFrame, features: list[str] = PREP_FEATURES) -> DataFrame:
    """Scale by the mean and population standard deviation of the symbol's train rows;
    a deviation of 0 (or none) is replaced by 1."""
    sym = Window.partitionBy("symbol")
    exprs = {}
    for f in features:
        train_x = F.when(_is_train(), F.col(f))
        mean = F.avg(train_x).over(sym)
        sd = F.stddev_pop(train_x).over(sym)
        sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        exprs[f] = (F.col(f) - mean) / sd
    return df.withColumns(exprs)


def class_weights(split_rows: DataFrame) -> DataFrame:
    """Balanced weights ``N/(2*N_c)`` per symbol and target class present in train rows."""
    counts = split_rows.filter(_is_train()).groupBy("symbol", "target").agg(F.count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("symbol"))
    return counts.withColumn("weight", div(total.cast("double"), F.lit(2.0) * F.col("n_rows")))


def with_class_weight(split_rows: DataFrame, col_name: str = "class_weight") -> DataFrame:
    """Attach each row's balanced class weight (from its symbol's train rows) as a column."""
    by_class = Window.partitionBy("symbol", "target")
    sym = Window.partitionBy("symbol")
    n_c = F.count(F.when(_is_train(), F.lit(1))).over(by_class)
    n = F.count(F.when(_is_train(), F.lit(1))).over(sym)
    return split_rows.withColumn(col_name, div(n.cast("double"), F.lit(2.0) * n_c))
