"""Incremental refresh gives the same features as a full recomputation on new dates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from kandela.plans.features import FULL_FEATURES, indicator_table
from kandela.plans.inputs import clean_bars, clean_index, raw_bars
from kandela.plans.refresh import refresh_features, refresh_stored_features, split_recent, store_feature_state


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refresh_equals_full_recomputation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bars = clean_bars(spark, data_dir)
    index = clean_index(spark, data_dir)
    check_refresh(bars, index)


def test_refresh_after_flat_prices_and_with_a_sparse_index(spark):
    """Made-up bars: 340 days without any move, and an index that stops early."""
    rng = np.random.default_rng(3)
    close = np.r_[np.full(340, 100.0), 100 + rng.normal(size=60).cumsum()]
    move = np.r_[np.zeros(340), np.ones(60)]
    days = pd.bdate_range("2020-01-01", periods=400).date
    rows = [("AAA.NS", d, float(c), float(c + m), float(c - m), float(c), 1000) for d, c, m in zip(days, close, move)]
    steady = 100 + rng.normal(size=400).cumsum()
    rows += [("BBB.NS", d, float(c), float(c + 1), float(c - 1), float(c), 1000 + i) for i, (d, c) in enumerate(zip(days, steady))]
    bars = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume long")
    index = spark.createDataFrame([row[1:] for row in rows[:90]], "date date, open double, high double, low double, close double, volume long")
    check_refresh(bars, index)


def check_refresh(bars, index):
    history, new = split_recent(bars, 15)
    stored = indicator_table(history, index, "full")
    got = refresh_features(stored, new, index, "full").toPandas().set_index(["symbol", "date"]).sort_index()
    full = indicator_table(bars, index, "full").join(new.select("symbol", "date"), ["symbol", "date"], "left_semi")
    want = full.select("symbol", "date", *FULL_FEATURES).toPandas().set_index(["symbol", "date"]).sort_index()
    assert got.index.equals(want.index) and len(got) > 0
    for col in FULL_FEATURES:
        x, y = got[col].to_numpy(dtype=float), want[col].to_numpy(dtype=float)
        ok = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=1e-7, atol=1e-9)
        assert ok.all(), (col, x[~ok][:3], y[~ok][:3])


def test_stored_state_is_carried_from_refresh_to_refresh(spark, small_dir, tmp_path):
    raw, index, store = raw_bars(spark, small_dir), clean_index(spark, small_dir), str(tmp_path)
    days = ["2024-12-10", "2024-12-16", "2024-12-17", "2024-12-31"]
    store_feature_state(spark, store, raw.where(f"date <= '{days[0]}'"), index.where(f"date <= '{days[0]}'"))
    parts = []
    for day in days[1:]:
        run = refresh_stored_features(spark, store, raw.where(f"date <= '{day}'"), index.where(f"date <= '{day}'"))
        parts.append(run.table("features").select("symbol", "date", *FULL_FEATURES).toPandas())
    got = pd.concat(parts).set_index(["symbol", "date"]).sort_index()
    full = indicator_table(clean_bars(spark, small_dir), index, "full").where(f"date > '{days[0]}'")
    want = full.select("symbol", "date", *FULL_FEATURES).toPandas().set_index(["symbol", "date"]).sort_index()
    assert got.index.equals(want.index) and len(got) > 0
    assert np.allclose(got.to_numpy(float), want.to_numpy(float), rtol=1e-7, atol=1e-9, equal_nan=True)
