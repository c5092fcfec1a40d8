"""Stored training runs, daily scoring and the backtest, with small members to keep fits quick."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kandela.plans import model_runs

SMALL = {
    "rf": {"numTrees": 5, "maxDepth": 4},
    "et": {"numTrees": 5, "maxDepth": 4},
    "gb": {"maxIter": 3},
    "cv": {"numTrees": 5, "maxDepth": 4},
}


def same(one, other, key):
    one, other = (df.toPandas().sort_values(key).reset_index(drop=True) for df in (one, other))
    pd.testing.assert_frame_equal(one, other, check_exact=True)


def test_pending_symbols_are_trained_once_and_failures_retried(spark, small_dir, tmp_path, monkeypatch):
    data, store = tmp_path / "data", str(tmp_path / "store")
    data.mkdir()
    for name in ("daily_bars", "index_bars", "exchange_listing"):
        (data / f"{name}.parquet").symlink_to(os.path.join(small_dir, f"{name}.parquet"))
    spark.read.parquet(os.path.join(small_dir, "result_store.parquet")).where("false").write.parquet(str(data / "result_store.parquet"))
    small_dir = str(data)
    with monkeypatch.context() as patched:
        patched.setattr(model_runs, "_results", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            model_runs.train_pending(spark, small_dir, store, SMALL)
    first = model_runs.train_pending(spark, small_dir, store, SMALL)
    assert len(os.listdir(f"{store}/runs")) == 1  # the interrupted run went on
    results = model_runs.stored_results(spark, store).toPandas()
    failed = {row.symbol for row in first.table("rejects").collect()}
    assert len(results) == results["symbol"].nunique() > 0 and failed
    assert (results["elapsed_sec"] > 0).all() and results["feature_importance"].map(len).eq(87).all()
    second = model_runs.train_pending(spark, small_dir, store, SMALL)
    assert {row.symbol for row in second.table("wanted").collect()} == failed
    assert spark.read.parquet(f"{store}/results").count() == len(results)


def test_scores_do_not_depend_on_how_days_are_batched(spark, small_dir, tmp_path):
    store = str(tmp_path)
    model_runs.train_as_of(spark, small_dir, store, dt.date(2024, 12, 20), SMALL)
    for day in (23, 24, 23):  # a repeated day replaces its scores
        model_runs.score_days(spark, small_dir, store, dt.date(2024, 12, day), dt.date(2024, 12, day))
    by_day = model_runs.daily_scores(spark, store)
    assert by_day.count() == by_day.select("symbol", "date").distinct().count() > 0
    at_once = model_runs.score_days(spark, small_dir, store, dt.date(2024, 12, 21))
    same(by_day.where("date <= '2024-12-24'"), at_once.where("date <= '2024-12-24'"), ["symbol", "date"])
    assert at_once.where("date > '2024-12-24'").count() > 0


def test_backtest_never_looks_ahead(spark, small_dir, tmp_path):
    cut = str(tmp_path)
    for name in ("daily_bars", "index_bars", "exchange_listing"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        kept = rows.where("date <= '2023-06-30'") if "date" in rows.columns else rows
        kept.write.parquet(os.path.join(cut, f"{name}.parquet"))
    whole = model_runs.walk_forward_backtest(spark, small_dir, 2023, SMALL)
    early = model_runs.walk_forward_backtest(spark, cut, 2023, SMALL)
    columns = ["symbol", "date", "p_up", "threshold", "position"]
    same(whole.where("date <= '2023-06-30'").select(columns), early.select(columns), ["symbol", "date"])
    held = whole.groupBy("symbol").agg(F.max_by("hold_equity", "date").alias("end"), F.product(1 + F.coalesce("next_return", F.lit(0.0))).alias("product"))
    assert all(abs(row.end - row.product) < 1e-9 for row in held.collect())


def test_daily_picks(spark):
    """Made-up calls of three stocks on two days."""
    monday, tuesday = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("A", monday, 0.9, 0.5, 0.10), ("B", monday, 0.9, 0.5, -0.02), ("C", monday, 0.7, 0.5, 0.5), ("A", tuesday, 0.2, 0.5, 0.3), ("B", tuesday, 0.5, 0.5, None)]
    calls = spark.createDataFrame(rows, "symbol string, date date, p_up double, threshold double, next_return double")
    first, second = model_runs.daily_picks(calls, most=2).orderBy("date").collect()
    assert (first.symbols, first.picks, second.symbols, second.picks) == (3, ["A", "B"], 2, [])
    assert [first.pick_return, second.pick_return, second.equity] == pytest.approx([0.04, 0, 1.04])
    assert [first.market_return, second.market_return, second.market_equity] == pytest.approx([0.58 / 3, 0.15, (1 + 0.58 / 3) * 1.15])
