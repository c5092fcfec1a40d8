"""Incremental feature refresh: features for newly arrived bars only.

A full feature run reads each symbol's whole history. When a few new bars arrive, the
refresh reads only the stored state (one row per symbol: the last stored date, every
smoothed value and running sum) and the last ``TAIL_ROWS`` stored bars, which cover the
longest trailing window. Smoothing resumes from the stored values and running sums from
the stored totals, so the new rows get exactly the values a full recomputation gives.
Symbols that can't resume this way are recomputed from their whole history instead: those
with fewer stored bars than the tail, those with a smoothed value that isn't seeded yet
(after long flat stretches), and those whose tail begins without an index close to carry.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.operators.indicators import smoothing_specs
from kandela.operators.joins import join_measured
from kandela.operators.market import MARKET_SMOOTHING
from kandela.plans.features import FULL_FEATURES, TWO_DAY_FEATURES, indicator_table
from kandela.plans.inputs import clean_index, raw_bars
from kandela.session import new_folder
from kandela.sources.bars import clean_daily_bars
from kandela.sources.runs import StoredRun, current_run

# Stored rows needed before the first new row: the 252-row channel plus the one-row lag.
TAIL_ROWS = 300
# The market columns look back at most this many rows, relative returns and beta included.
MARKET_ROWS = 100
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
SECOND_PASS = ["MACD_sig", "ADX"]
RUNNING_SUMS = ["OBV", "_cum_tpv", "_cum_v"]


def state_columns(market: bool = True) -> list[str]:
    names = [s.out for s in smoothing_specs()] + SECOND_PASS + RUNNING_SUMS
    if market:
        names += [s.out for s in MARKET_SMOOTHING]
    return names


def feature_state(features: DataFrame, market: bool = True) -> DataFrame:
    """One row per symbol from a stored indicator table: its last date, its row count and
    every value a refresh resumes from."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    last = features.withColumn("_r", F.row_number().over(newest_first)).filter(F.col("_r") == 1)
    return last.select(
        "symbol",
        F.col("date").alias("_st_date"),
        F.col("_nbars").alias("_st_rows"),
        *[F.col(c).alias(f"_st_{c}") for c in state_columns(market)],
    )


def resumable_state(stored: DataFrame, index: DataFrame | None = None, profile: str = "full", tail_rows: int = TAIL_ROWS) -> DataFrame:
    """``feature_state`` of the symbols that a refresh can resume from it."""
    market = index is not None and profile == "full"
    state = feature_state(stored, market)
    seeded = [F.col(c).isNotNull() for c in state.columns if c.startswith("_st_")]
    side = state.filter((F.col("_st_rows") >= tail_rows) & reduce(and_, seeded))
    if market:
        dated = index.filter(F.col("close").isNotNull()).select("date").distinct()
        early = _newest(stored, tail_rows).filter(F.col("_r") > MARKET_ROWS)
        side = side.join(early.join(dated, "date", "left_semi").select("symbol").distinct(), "symbol", "left_semi")
    return side


def refresh_indicators(
    stored: DataFrame,
    new_bars: DataFrame,
    index: DataFrame | None = None,
    profile: str = "full",
    tail_rows: int = TAIL_ROWS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Indicator rows for ``new_bars`` only, continuing from the stored ones.

    ``stored``: an indicator table with at least each symbol's last ``tail_rows`` rows: the
    last one is the state, all of them feed the trailing windows. ``new_bars``: clean bars
    after each symbol's last stored date. ``history`` holds the earlier bars of the symbols
    that can't resume (by default those in ``stored``).
    """
    side = resumable_state(stored, index, profile, tail_rows)
    tail = _newest(stored, tail_rows).select(*BAR_COLUMNS, F.col("ATR").alias("_tail_ATR"))
    arrivals = new_bars.select(*BAR_COLUMNS).withColumn("_tail_ATR", F.lit(None).cast("double"))
    frame = tail.withColumn("_new", F.lit(False)).unionByName(arrivals.withColumn("_new", F.lit(True)))
    resumable = join_measured(frame, side, "symbol", "inner").withColumn("_seed", F.col("date") == F.col("_st_date"))
    continued = indicator_table(resumable, index, profile, continuing=True).filter(F.col("_new"))
    continued = continued.withColumn("_nbars", F.col("_st_rows") + F.col("_nbars") - tail_rows)

    whole = (stored if history is None else history).select(*BAR_COLUMNS).unionByName(new_bars.select(*BAR_COLUMNS))
    others = whole.join(side.select("symbol"), "symbol", "left_anti")
    fresh = indicator_table(others, index, profile).join(new_bars.select("symbol", "date"), ["symbol", "date"], "left_semi")
    names = FULL_FEATURES if profile == "full" else TWO_DAY_FEATURES
    kept = [*BAR_COLUMNS, "_nbars", "ATR", *names, *state_columns(index is not None and profile == "full")]
    return continued.select(*_columns(continued, kept)).unionByName(fresh.select(*_columns(fresh, kept)))


def refresh_features(stored: DataFrame, new_bars: DataFrame, index: DataFrame | None = None, profile: str = "full", tail_rows: int = TAIL_ROWS) -> DataFrame:
    """The profile's features for ``new_bars`` only, continuing from a stored indicator table."""
    names = FULL_FEATURES if profile == "full" else TWO_DAY_FEATURES
    return refresh_indicators(stored, new_bars, index, profile, tail_rows).select("symbol", "date", *names)


def _newest(stored: DataFrame, rows: int) -> DataFrame:
    """Each symbol's last rows, numbered from the newest in ``_r``."""
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    return stored.withColumn("_r", F.row_number().over(newest_first)).filter(F.col("_r") <= rows)


def split_recent(bars: DataFrame, new_rows: int) -> tuple[DataFrame, DataFrame]:
    """``(history, new)``: each symbol's last ``new_rows`` bars form the new arrivals."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    ranked = bars.withColumn("_r", F.row_number().over(newest_first))
    return ranked.filter(F.col("_r") > new_rows).drop("_r"), ranked.filter(F.col("_r") <= new_rows).drop("_r")


# Stored state -------------------------------------------------------------------------------


def store_feature_state(spark: SparkSession, store_dir: str, raw: DataFrame, index: DataFrame) -> StoredRun:
    """Start a store from the whole history: keep what later refreshes resume from."""
    run = StoredRun(spark, store_dir)
    run.table("recent", lambda: _recent_rows(indicator_table(clean_daily_bars(raw), index, "full")))
    run.publish()
    return run


def refresh_stored_features(spark: SparkSession, store_dir: str, raw: DataFrame, index: DataFrame) -> StoredRun:
    """Compute and store the ``features`` of all bars dated after the last refresh.

    Reads the stored recent rows and the new part of ``raw``. Earlier bars are read again
    only for symbols that have a long history but can't resume. Bars that arrive for dates
    already refreshed need a new store.
    """
    recent = current_run(spark, store_dir).table("recent")
    through = recent.agg(F.max("date")).first()[0]
    new = clean_daily_bars(raw, start=through + dt.timedelta(days=1)) if through else clean_daily_bars(raw)
    long = feature_state(recent).filter(F.col("_st_rows") >= TAIL_ROWS).select("symbol")
    stuck = long.join(resumable_state(recent, index).select("symbol"), "symbol", "left_anti").checkpoint()
    history = None
    if not stuck.isEmpty():
        earlier = join_measured(raw.filter(F.col("date") <= F.lit(through)), stuck, "symbol", "left_semi")
        history = recent.select(*BAR_COLUMNS).join(stuck, "symbol", "left_anti").unionByName(clean_daily_bars(earlier).select(*BAR_COLUMNS))
    run = StoredRun(spark, store_dir)
    rows = run.table("features", lambda: refresh_indicators(recent, new, index, "full", history=history))
    run.table("recent", lambda: _recent_rows(recent.unionByName(rows.select(*recent.columns))))
    run.publish()
    return run


def _recent_rows(indicators: DataFrame) -> DataFrame:
    return _newest(indicators, TAIL_ROWS).select(*_columns(indicators, [*BAR_COLUMNS, "_nbars", "ATR", *state_columns()]))


def _columns(df: DataFrame, names: list[str]) -> list[F.Column]:
    """Columns by name, each once; NULL for the market state, which an empty index lacks."""
    return [F.col(name) if name in df.columns else F.lit(None).cast("double").alias(name) for name in dict.fromkeys(names)]


def incremental_feature_refresh(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Store the state that the bars up to ``days`` before the latest date leave behind,
    then compute the features of the later bars from it."""
    raw, index = raw_bars(spark, data_dir), clean_index(spark, data_dir)
    last = raw.agg(F.max("date")).first()[0]
    if last is None:
        return indicator_table(clean_daily_bars(raw), index).select("symbol", "date", *FULL_FEATURES)
    cut = F.lit(last - dt.timedelta(days=days))
    store_dir = new_folder(spark, "features")
    store_feature_state(spark, store_dir, raw.filter(F.col("date") <= cut), index.filter(F.col("date") <= cut))
    refreshed = refresh_stored_features(spark, store_dir, raw, index)
    return refreshed.table("features").select("symbol", "date", *FULL_FEATURES)
