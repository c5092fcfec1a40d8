"""Breadth, portfolio curves and prediction outcomes against plain loops."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from kandela.plans import history
from kandela.plans.inputs import clean_bars, table


@pytest.fixture(scope="module")
def bars(spark, odd_dir) -> pd.DataFrame:
    return clean_bars(spark, odd_dir).toPandas().sort_values(["symbol", "date"]).reset_index(drop=True)


def test_market_breadth(spark, odd_dir, bars):
    by = bars.groupby("symbol")
    before = by["close"].shift()
    mean = by["close"].transform(lambda x: x.rolling(200).mean())
    high, low = by["high"].transform(lambda x: x.rolling(252).max()), by["low"].transform(lambda x: x.rolling(252).min())
    marks = pd.DataFrame({"date": bars["date"], "up": bars["close"] > before, "down": bars["close"] < before, "top": bars["high"] == high, "low": bars["low"] == low})
    want = marks.groupby("date").sum()
    known = mean.notna()
    above = (bars["close"] > mean)[known].groupby(bars["date"][known]).mean() * 100
    got = history.market_breadth(spark, odd_dir).toPandas().set_index("date").sort_index()
    assert got["symbols"].tolist() == bars.groupby("date").size().tolist()
    assert (got[["advancing", "declining", "new_highs", "new_lows"]].to_numpy() == want.to_numpy()).all()
    assert got["pct_above_200"].dropna().to_numpy() == pytest.approx(above.to_numpy())


def test_portfolio_history(spark, odd_dir, bars):
    lots = table(spark, odd_dir, "portfolio_lots").toPandas()
    got = history.portfolio_history(spark, odd_dir).toPandas().set_index(["portfolio_id", "date"])
    assert not got.index.duplicated().any()
    days = sorted(bars["date"].unique())
    series = {symbol: rows.set_index("date")["close"].reindex(days).ffill() for symbol, rows in bars.groupby("symbol")}
    added = (lots["added_at"] + pd.Timedelta(hours=5, minutes=30)).dt.date
    assert len(got) == sum(sum(day >= first for day in days) for first in added.groupby(lots["portfolio_id"]).min())
    for (portfolio, day), row in got.sample(40, random_state=1).iterrows():
        held = lots[(lots["portfolio_id"] == portfolio) & (added <= day)]
        prices = [series[symbol][day] if symbol in series else float("nan") for symbol in held["symbol"]]
        value = sum(price * qty for price, qty in zip(prices, held["qty"]) if price == price)
        assert (row["lots"], row["unpriced"]) == (len(held), sum(price != price for price in prices))
        assert row["value"] == pytest.approx(value) and row["invested"] == pytest.approx((held["qty"] * held["buy_price"]).sum())


def test_prediction_outcomes(spark, odd_dir, bars):
    runs = table(spark, odd_dir, "result_store").toPandas().drop_duplicates(["symbol", "run_id"]).set_index(["symbol", "run_id"])
    got = history.prediction_outcomes(spark, odd_dir).toPandas().set_index(["symbol", "run_id"])
    assert len(got) == len(runs) and not got.index.duplicated().any()
    for key, row in got.iterrows():
        run, series = runs.loc[key], bars[bars["symbol"] == key[0]].reset_index(drop=True)
        closes = pd.to_datetime(series["date"]) + dt.timedelta(hours=10)
        past = series[closes <= run["trained_at"]]
        step = 2 if run["profile"] == "two_day" else 1
        if len(past) == 0:
            assert pd.isna(row["base_date"]) and pd.isna(row["move"])
            continue
        assert row["base_date"] == past["date"].iloc[-1]
        later = series.iloc[len(past) - 1 + step] if len(past) - 1 + step < len(series) else None
        assert (later is None and pd.isna(row["move"])) or row["move"] == pytest.approx(later["close"] / past["close"].iloc[-1] - 1)
        if pd.notna(row["actual"]) and row["prediction"]:
            assert row["correct"] == ((row["prediction"] == "UP") == (row["move"] > 0))
