"""Literal cases and edge cases of the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kandela.operators import ensemble, serving
from kandela.operators.indicators import add_calendar, add_indicators
from kandela.operators.labels import chrono_split, label_significant_move, walk_forward_folds
from kandela.operators.market import MARKET_COLUMNS, RELATIVE_COLUMNS
from kandela.operators.ticks import latest_quote, session_columns
from kandela.plans.features import indicator_table
from kandela.sources.bars import min_history_gate
from kandela.sources.listing import build_universe

D0 = dt.date(2020, 1, 1)


def bars_frame(spark, closes, symbol="S.NS", volume=100, spread=0.0):
    rows = [
        (symbol, D0 + dt.timedelta(days=i), float(c), float(c) + spread, float(c) - spread, float(c), int(volume))
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, volume bigint")


def test_literal_indicator_values(spark):
    out = add_indicators(bars_frame(spark, [10, 11, 12, 11, 16])).orderBy("date").collect()
    assert [r.OBV for r in out] == [100.0, 200.0, 300.0, 200.0, 300.0]
    # Short history: oscillators take their defaults on every row.
    assert {r.STOCH_k for r in out} == {50.0} and {r.WILLR for r in out} == {-50.0}
    assert {r.CCI for r in out} == {0.0} and {r.ADX for r in out} == {25.0}
    assert [r.TENKAN for r in out] == [10.0, 11.0, 12.0, 11.0, 16.0]


def test_constant_prices_do_not_fail(spark):
    bars = bars_frame(spark, [100.0] * 300, volume=0)
    index = spark.createDataFrame(
        [(D0 + dt.timedelta(days=i), 100.0, 100.0, 100.0, 100.0 + (i % 3), 1) for i in range(300)],
        "date date, open double, high double, low double, close double, volume bigint",
    )
    out = indicator_table(bars, index, "full").orderBy("date").collect()
    last = out[-1]
    assert last.BB_pos == 0.0 and last.Vol_ratio == 0.0
    assert last.RSI_14 is None and last.VWAP_dist is None and last.Corr_20 is None


def test_empty_index_gives_zero_market_columns(spark):
    bars = bars_frame(spark, [10 + i % 5 for i in range(80)])
    empty = spark.createDataFrame([], "date date, open double, high double, low double, close double, volume bigint")
    out = indicator_table(bars, empty, "full").select(*MARKET_COLUMNS, *RELATIVE_COLUMNS).collect()
    assert all(v == 0.0 for r in out for v in r)


def test_significant_move_labels(spark):
    cases = {101.0: None, 102.0: 1, 98.0: 0}
    for nxt, want in cases.items():
        df = spark.createDataFrame(
            [("S", D0, 100.0, 0.02), ("S", D0 + dt.timedelta(1), nxt, 0.02)], "symbol string, date date, close double, ATR_pct double"
        )
        got = label_significant_move(df).orderBy("date").first().target
        assert got == want
    df = spark.createDataFrame(
        [("S", D0, 100.0, None), ("S", D0 + dt.timedelta(1), 110.0, None)], "symbol string, date date, close double, ATR_pct double"
    )
    assert label_significant_move(df).orderBy("date").first().target is None


@pytest.mark.parametrize("n,sizes", [(300, (210, 45, 45)), (330, (230, 50, 50))])
def test_chrono_split_sizes(spark, n, sizes):
    df = spark.createDataFrame([("S", D0 + dt.timedelta(days=i), i % 2) for i in range(n)], "symbol string, date date, target int")
    got = {r.split: r.n for r in chrono_split(df).groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert (got["train"], got["val"], got["test"]) == sizes


def test_chrono_split_drops_short_symbols(spark):
    df = spark.createDataFrame([("S", D0 + dt.timedelta(days=i), 1) for i in range(299)], "symbol string, date date, target int")
    assert chrono_split(df).count() == 0


def test_walk_forward_blocks(spark):
    df = spark.createDataFrame(
        [("S", D0 + dt.timedelta(days=i), 1, "train") for i in range(302)], "symbol string, date date, target int, split string"
    )
    folds = walk_forward_folds(df).withColumn("i", F.datediff("date", F.lit(D0)))
    starts = [r.s for r in folds.filter(F.col("role") == "test").groupBy("fold").agg(F.min("i").alias("s")).orderBy("fold").collect()]
    assert starts == [52, 102, 152, 202, 252]
    sizes = {r.fold: r.n for r in folds.filter(F.col("role") == "test").groupBy("fold").agg(F.count("*").alias("n")).collect()}
    assert set(sizes.values()) == {50}


def test_history_gate_boundary(spark):
    rows = [("A", D0 + dt.timedelta(days=i)) for i in range(399)] + [("B", D0 + dt.timedelta(days=i)) for i in range(400)]
    df = spark.createDataFrame(rows, "symbol string, date date")
    got = {r.symbol: r.kept for r in min_history_gate(df, start=dt.date(2000, 1, 1)).collect()}
    assert got == {"A": False, "B": True}


def test_calendar_cases(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 6, 3),), (dt.date(2024, 3, 31),)], "date date")
    out = {r.date: r for r in add_calendar(df).collect()}
    assert out[dt.date(2024, 12, 30)].Day_of_week == 0 and out[dt.date(2024, 12, 30)].Week_of_year == 1
    assert out[dt.date(2024, 6, 3)].Is_month_start == 0
    assert out[dt.date(2024, 3, 31)].Is_quarter_end == 1


def test_market_session_edges(spark):
    stamps = ["2024-01-01 03:44:59", "2024-01-01 03:45:00", "2024-01-01 10:00:00", "2024-01-01 10:00:00.000001"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string").withColumn("ts", F.to_timestamp("s"))
    got = [r.is_open for r in df.select("s", *session_columns(F.col("ts"))).orderBy("s").collect()]
    assert got == [False, True, True, False]


def test_latest_quote_cases(spark):
    two = spark.createDataFrame([("S", D0, 100.0), ("S", D0 + dt.timedelta(1), 101.5)], "symbol string, date date, close double")
    r = latest_quote(two).first()
    assert (r.price, r.delta) == (101.5, 1.5)
    one = spark.createDataFrame([("S", D0, 100.0)], "symbol string, date date, close double")
    assert latest_quote(one).first().delta == 0.0


def test_portfolio_cases(spark):
    lots = spark.createDataFrame(
        [(1, 1, "A", 2, 90.0), (2, 1, "B", 2, 90.0), (3, 1, "A", 1, 0.0)], "lot_id long, portfolio_id long, symbol string, qty long, buy_price double"
    )
    quotes = spark.createDataFrame([("A", 100.0)], "symbol string, price double")
    signals = spark.createDataFrame([("A", "UP", 70.0), ("B", "UP", 60.0)], "symbol string, prediction string, confidence double")
    out = {r.lot_id: r for r in serving.value_lots(lots, quotes, signals).collect()}
    assert (out[1].value, out[1].pnl, out[1].pnl_pct, out[1].advice) == (200.0, 20.0, 11.11, "Hold")
    assert (out[2].price, out[2].value, out[2].pnl, out[2].pnl_pct, out[2].advice) == (None, 0.0, -180.0, -100.0, "Sell")
    assert out[3].pnl_pct == 0.0


def test_signal_scales_and_bands(spark):
    merged = spark.createDataFrame(
        [("F", "full", 0.7, 0.5), ("T", "two_day", 0.7, None), ("E", "full", 0.5, 0.5), ("N", "full", None, 0.5)],
        "symbol string, profile string, p_up double, threshold double",
    )
    out = {r.symbol: r for r in serving.signal_from_probability(merged).collect()}
    assert (out["F"].prediction, out["F"].confidence) == ("UP", 40.0)
    assert (out["T"].prediction, out["T"].confidence, out["T"].band) == ("UP", 70.0, "high")
    assert (out["E"].prediction, out["E"].confidence) == ("DOWN", 0.0)
    assert out["N"].prediction is None and out["N"].band is None
    bands = spark.createDataFrame([(54.99,), (55.0,), (60.0,), (65.0,)], "c double").select(ensemble.confidence_band(F.col("c")).alias("b"))
    assert [r.b for r in bands.collect()] == ["low", "medium", "medium", "high"]


def test_compare_has_five_rows_per_request(spark):
    requests = spark.createDataFrame([(1, "A", "B"), (2, "A", "A"), (3, "A", None)], "request_id long, symbol_a string, symbol_b string")
    facts = spark.createDataFrame(
        [("A", 1450.05, "UP", 70.0, 55.555, -0.5)], "symbol string, price double, prediction string, confidence double, rsi double, adx double"
    )
    out = serving.compare_symbols(requests, facts).collect()
    assert len(out) == 15
    by = {(r.request_id, r.metric): r for r in out}
    assert by[(1, "Price")].a == "1450.05" and by[(1, "Price")].b is None
    assert by[(1, "ADX")].a == "-0.50" and by[(2, "RSI")].a == by[(2, "RSI")].b == "55.56"


def test_ensemble_tie_breaks(spark):
    rows = [("S", "val", t, [0.9, 0.9] if t == 1 else [0.1, 0.1]) for t in [1, 0, 1, 0, 1, 0]]
    scores = spark.createDataFrame(rows, "symbol string, split string, target int, probs array<double>")
    tuned = ensemble.tune_ensemble(scores).first()
    assert tuned.weights == [1.0, 0.0] and tuned.threshold == 0.5000000000000001
    assert ensemble.tune_weights(scores).first().weights == [0.5, 0.5]


def test_direction_and_confidence_functions(spark):
    df = spark.createDataFrame([(0.7, 0.5), (0.5, 0.5)], "p double, t double")
    out = df.select(
        ensemble.predict_direction(F.col("p"), F.col("t")).alias("d"),
        F.round(ensemble.margin_confidence(F.col("p"), F.col("t")), 2).alias("m"),
        F.round(ensemble.max_prob_confidence(F.col("p")), 2).alias("x"),
    ).collect()
    assert (out[0].d, out[0].m, out[0].x) == ("UP", 40.0, 70.0)
    assert (out[1].d, out[1].m) == ("DOWN", 0.0)


def test_universe_cleaning(spark):
    # Made-up listing lines with padded, junk and repeated codes.
    rows = [
        (1, "  ABC\t", "Old Name"),
        (2, "nan", "Junk"),
        (3, " ABC", " New Name "),
        (4, None, "Blank"),
        (5, "abc", "Lower"),
        (6, "  ", "Empty"),
    ]
    listing = spark.createDataFrame(rows, "line_no long, symbol_code string, company_name string")
    out = {r.code: r for r in build_universe(listing).collect()}
    assert set(out) == {"ABC", "abc"}
    assert (out["ABC"].symbol, out["ABC"].name, out["ABC"].position) == ("ABC.NS", "New Name", 1)


def test_quarantine_and_clean_bars_account_for_every_raw_row(spark, odd_dir):
    from kandela.plans.inputs import clean_bars, raw_bars
    from kandela.plans.market_data import daily_bar_quarantine

    raw = raw_bars(spark, odd_dir)
    quarantined = daily_bar_quarantine(spark, odd_dir)
    assert raw.count() == clean_bars(spark, odd_dir).count() + quarantined.count()
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"superseded", "copy", "invalid", "too_old"} and {"invalid", "too_old"} <= reasons


def test_adjustment_undefined_ratio_gives_null_prices(spark):
    from kandela.sources.bars import adjust_prices

    inf, nan = float("inf"), float("nan")
    rows = [
        ("S", D0, 50.0, 60.0, 40.0, inf, 100.0, 10),
        ("S", D0, 50.0, 60.0, 40.0, 0.0, 100.0, 10),
        ("S", D0, 50.0, 60.0, 40.0, 55.0, nan, 10),
        ("S", D0, inf, 60.0, 40.0, 50.0, 25.0, 10),
    ]
    df = spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double, adj_close double, volume bigint")
    df = df.withColumn("fetched_at", F.current_timestamp())
    out = adjust_prices(df).collect()
    for r in out[:3]:
        assert (r.open, r.high, r.low, r.close) == (None, None, None, None)
    assert (out[3].open, out[3].high, out[3].low, out[3].close) == (None, 30.0, 20.0, 25.0)


def test_bars_from_wide_frame(spark):
    from kandela.sources.bars import bars_from_wide

    wide = spark.createDataFrame(
        [(D0, 1.0, 2.0, 10, 20)], "date date, `close|A.NS` double, `close|B.NS` double, `volume|A.NS` bigint, `volume|B.NS` bigint"
    )
    out = {r.symbol: r for r in bars_from_wide(wide, ["A.NS", "B.NS"], fields=("close", "volume")).collect()}
    assert (out["A.NS"].close, out["A.NS"].volume, out["B.NS"].close) == (1.0, 10, 2.0)


def test_listing_csv_headers_are_trimmed(spark, tmp_path):
    from kandela.sources.listing import build_universe, read_listing_csv

    # A made-up listing file with padded header names.
    path = tmp_path / "listing.csv"
    path.write_text(" SYMBOL ,NAME OF COMPANY , SERIES\n ABC ,Alpha Ltd,EQ\nXYZ,Xylo Ltd,BE\n")
    listing = read_listing_csv(spark, str(path))
    uni = {r.code: r for r in build_universe(listing).collect()}
    assert set(uni) == {"ABC", "XYZ"} and uni["ABC"].position == 1 and uni["XYZ"].name == "Xylo Ltd"


def test_session_flags_take_the_earliest_of_copies_received_together(spark):
    from kandela.operators.ticks import market_session_flags

    # Made-up copies of one print, two of which arrived at the same time.
    rows = [(1, dt.datetime(2024, 12, 2, 5, minute), dt.datetime(2024, 12, 2, 6, received)) for minute, received in ((9, 0), (3, 0), (1, 5))]
    ticks = spark.createDataFrame(rows, "tick_id long, ts timestamp, received_at timestamp")
    assert [row.ts.minute for row in market_session_flags(ticks.repartition(3)).collect()] == [3]
