"""Streams against a brute-force batch reading of the same rules, and restarts."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from kandela.operators.ticks import resample
from kandela.plans.inputs import table
from kandela.streaming import jobs, minute_bars
from kandela.streaming.batch_sink import append_batch, read_batches
from kandela.streaming.latest_quote import read_latest_quotes, start_latest_quote
from kandela.streaming.minute_bars import corrections, read_minute_bars, read_partials, start_minute_bars, write_corrected_bars


def brute_minute_bars(ticks: pd.DataFrame) -> pd.DataFrame:
    t = ticks.sort_values(["received_at", "tick_id"], kind="stable").drop_duplicates("tick_id", keep="first")
    t = t[t["price"].notna()].copy()
    t["minute_start"] = t["ts"].dt.floor("min")
    t = t[t["received_at"] <= t["minute_start"] + pd.Timedelta(minutes=11)]
    t = t.sort_values(["ts", "tick_id"])
    g = t.groupby(["symbol", "minute_start"])
    return pd.DataFrame(
        {
            "open": g["price"].first(),
            "high": g["price"].max(),
            "low": g["price"].min(),
            "close": g["price"].last(),
            "volume": g["volume"].sum(),
            "n_ticks": g["price"].size(),
        }
    ).reset_index()


def _bars(spark, out):
    pdf = read_minute_bars(spark, out).toPandas()
    pdf["minute_start"] = pd.to_datetime(pdf["minute_start"])
    return pdf.sort_values(["symbol", "minute_start"]).reset_index(drop=True)


def _brute(spark, data_dir):
    ticks = table(spark, data_dir, "ticks").toPandas()
    for c in ("ts", "received_at"):
        ticks[c] = pd.to_datetime(ticks[c])
    return brute_minute_bars(ticks).sort_values(["symbol", "minute_start"]).reset_index(drop=True)


def test_stream_minute_bars_match_rules_with_restart(spark, odd_dir):
    ticks = table(spark, odd_dir, "ticks").toPandas()
    ticks = ticks.sort_values("received_at", kind="stable").reset_index(drop=True)
    for c in ("ts", "received_at"):
        ticks[c] = pd.to_datetime(ticks[c]).dt.tz_localize("UTC")
    work = tempfile.mkdtemp(prefix="kandela-stream-test-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    chunks = [ticks.iloc[k * len(ticks) // 4 : (k + 1) * len(ticks) // 4] for k in range(4)]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # First run sees half of the feed, the restart from the same checkpoint sees the rest.
    for k, chunk in enumerate(chunks):
        chunk.to_parquet(os.path.join(feed, f"part{k}.parquet"), index=False, coerce_timestamps="us")
        if k in (1, 3):
            q = start_minute_bars(spark, feed, out, ckpt, max_files_per_trigger=1)
            q.awaitTermination()
    got = _bars(spark, out)
    want = _brute(spark, odd_dir)
    assert len(got) == len(want)
    merged = want.merge(got, on=["symbol", "minute_start"], suffixes=("_w", "_g"))
    assert len(merged) == len(want)
    for col in ["open", "high", "low", "close", "volume", "n_ticks"]:
        assert (merged[f"{col}_w"] == merged[f"{col}_g"]).all(), col

    # Late prints are added to the stored bars, and every minute they touched is reported.
    write_corrected_bars(spark, out, os.path.join(work, "corrected"))
    stored = spark.read.parquet(os.path.join(work, "corrected")).drop("date")
    complete = resample(table(spark, odd_dir, "ticks"), "minute").select(*stored.columns)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, complete.collect()))
    first = ticks.drop_duplicates("tick_id", keep="first")
    first = first[first["price"].notna()].assign(minute_start=first["ts"].dt.floor("min"))
    late = first[first["received_at"] > first["minute_start"] + pd.Timedelta(minutes=11)].groupby(["symbol", "minute_start"])
    late = pd.DataFrame({"late_prints": late.size(), "corrected_at": late["received_at"].max()})
    assert len(late) > 0
    published = {(row.symbol, row.minute_start): row for row in read_minute_bars(spark, out).collect()}
    bars = {(row.symbol, row.minute_start): row for row in stored.collect()}
    changed = corrections(read_partials(spark, out)).collect()
    assert len(changed) == len(late)
    for row in changed:
        key = row.symbol, row.minute_start
        expected = late.loc[row.symbol, pd.Timestamp(row.minute_start, tz="UTC")]
        assert (row.late_prints, pd.Timestamp(row.corrected_at, tz="UTC")) == (expected["late_prints"], expected["corrected_at"])
        assert all(row[name] == bars[key][name] for name in ("open", "high", "low", "close", "volume"))
        before = published.get(key)
        assert (row.old_close, row.old_volume) == ((before.close, before.volume) if before else (None, None))


def test_stream_quotes_equal_last_two_minutes(spark, small_dir):
    work = tempfile.mkdtemp(prefix="kandela-quote-test-")
    out = os.path.join(work, "minute")
    q = start_minute_bars(spark, small_dir, out, os.path.join(work, "c1"), file_glob="ticks.parquet")
    q.awaitTermination()
    q = start_latest_quote(spark, out, os.path.join(work, "quotes"), os.path.join(work, "c2"))
    q.awaitTermination()
    quotes = {r.symbol: r for r in read_latest_quotes(spark, os.path.join(work, "quotes")).collect()}
    bars = _bars(spark, out)
    for symbol, g in bars.groupby("symbol"):
        g = g.sort_values("minute_start")
        last = g.iloc[-1]
        delta = last["close"] - g.iloc[-2]["close"] if len(g) > 1 else 0.0
        assert quotes[symbol].price == round(last["close"], 2)
        assert abs(quotes[symbol].delta - round(delta, 2)) < 1e-9
        assert pd.Timestamp(quotes[symbol].as_of) == last["minute_start"]


def test_a_feed_of_several_files_is_read_whole(spark, small_dir, tmp_path):
    table(spark, small_dir, "ticks").repartition(3).write.parquet(str(tmp_path / "ticks.parquet"))
    for name in ("portfolio_lots.parquet", "result_store.parquet"):
        (tmp_path / name).symlink_to(os.path.join(small_dir, name))
    for job in (jobs.stream_minute_bars_job, jobs.stream_latest_quote_job, jobs.stream_portfolio_value_job):
        one, several = (sorted(map(tuple, job(spark, folder).collect())) for folder in (small_dir, str(tmp_path)))
        assert one == several and one


def test_a_print_resent_after_days_counts_once(spark, tmp_path):
    """Made-up prints: the same trade arrives again three days later, in another batch."""
    feed = tmp_path / "feed"
    feed.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    ts = pd.Timestamp("2024-12-02 04:00:30", tz="UTC")
    for part, received in enumerate([ts, ts + pd.Timedelta(days=3)]):
        rows = pd.DataFrame({"tick_id": [7], "symbol": ["AAA.NS"], "ts": [received], "price": [10.0], "volume": [5], "received_at": [received]})
        rows.to_parquet(feed / f"part{part}.parquet", index=False, coerce_timestamps="us")
        start_minute_bars(spark, str(feed), out, ckpt).awaitTermination()
    assert [row.n_ticks for row in read_minute_bars(spark, out).collect()] == [1]


def _feed(folder, *batches):
    """Store made-up prints, a file for each batch: id, symbol, second, price, volume, second of receipt."""
    folder.mkdir()
    for part, prints in enumerate(batches):
        rows = pd.DataFrame(prints, columns=["tick_id", "symbol", "ts", "price", "volume", "received_at"]).astype({"price": "float64"})
        for c in ("ts", "received_at"):
            rows[c] = pd.Timestamp("2024-12-02 04:00:00", tz="UTC") + pd.to_timedelta(rows[c], unit="s")
        rows.to_parquet(folder / f"part{part}.parquet", index=False, coerce_timestamps="us")
    return str(folder)


def test_copies_nulls_and_empty_batches(spark, tmp_path):
    """Made-up prints: copies within and across batches, in other blocks of ids, without price or symbol."""
    first = [(1, "A", 1, 10.0, 5, 2), (1, "A", 1, 10.0, 5, 2), (1, "B", 1, 99.0, 5, 3), (2, "A", 5, None, 5, 6), (2, "A", 5, 11.0, 5, 7), (5000, None, 9, 12.0, 5, 9)]
    again = [(1, "A", 70, 10.0, 5, 70), (2, "A", 71, 13.0, 5, 71), (5000, "A", 72, 12.0, 5, 72), (5001, "A", 8, 14.0, 5, 73)]
    feed = _feed(tmp_path / "feed", first, [], again)
    out = str(tmp_path / "out")
    start_minute_bars(spark, feed, out, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    bars = {row.symbol: (row.open, row.high, row.low, row.close, row.volume, row.n_ticks) for row in read_minute_bars(spark, out).collect()}
    assert bars == {"A": (10.0, 14.0, 10.0, 14.0, 10, 2), None: (12.0, 12.0, 12.0, 12.0, 5, 1)}


def test_bars_and_id_log_share_one_grouping_by_id(spark, tmp_path, monkeypatch):
    """Copies are dropped once for a batch; the log is then written without grouping again."""
    feed = _feed(tmp_path / "feed", [(1, "A", 1, 10.0, 5, 2)], [(2, "A", 3, 11.0, 5, 4)])
    plans = {}

    def append(df, root, batch_id, **options):
        plans[os.path.basename(root), batch_id] = df._jdf.queryExecution().withCachedData().toString()
        return append_batch(df, root, batch_id, **options)

    monkeypatch.setattr(minute_bars, "append_batch", append)
    start_minute_bars(spark, feed, str(tmp_path / "out"), str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
    assert {key: plan.count("Aggregate [") for key, plan in plans.items()} == {("bars", 0): 1, ("seen", 0): 0, ("bars", 1): 1, ("seen", 1): 0}
    assert all("Join" not in plan for plan in plans.values())


def test_prints_without_a_time_of_receipt(spark):
    """Made-up prints: copies, some or all of them without a time of receipt, and an id of the log."""
    schema = "tick_id long, symbol string, ts timestamp, price double, volume long, received_at timestamp"
    at = pd.date_range("2024-12-02 04:00:00", periods=4, freq="s").to_pydatetime()
    rows = [(1, at[3], 3.0), (1, at[2], 2.0), (2, None, 4.0), (2, at[1], 5.0), (3, None, 6.0), (4, at[1], 7.0), (None, at[1], 8.0)]
    batch = spark.createDataFrame([(i, "A", at[0], price, 1, received) for i, received, price in rows], schema)
    new = minute_bars.new_prints(batch, spark.createDataFrame([(4, 0), (4, 0), (None, 0)], minute_bars.SEEN_IDS))
    assert {row.tick_id for row in new.collect()} == {1, 2, 3, None}
    counted = minute_bars.counted_prints(new)
    assert {(row.tick_id, row.price) for row in counted.collect()} == {(1, 2.0), (2, 5.0), (None, 8.0)}

    # The first and last print of a bar are each looked for once, price included.
    bars = minute_bars.partial_bars(counted)
    assert [(row.open, row.first_key.tick_id, row.close, row.last_key.tick_id) for row in bars.collect()] == [(8.0, None, 5.0, 2)]
    plan = bars._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("struct(ts, ts#") == 2


def test_changes_come_from_the_minutes_stored(spark, tmp_path, monkeypatch):
    """Made-up prints: late ones with and without a published bar, a symbol or a price, and a late copy."""
    prints = [(1, "A", 1, 10.0, 5, 2), (2, "A", 5, 12.0, 5, 4000), (3, None, 6, 7.0, 5, 4001), (4, "A", 7, None, 5, 4002), (1, "A", 1, 10.0, 5, 4003), (5, "B", 1, 8.0, 5, 2)]
    feed, out, plans = _feed(tmp_path / "feed", prints), str(tmp_path / "out"), []
    start_minute_bars(spark, feed, out, str(tmp_path / "ckpt")).awaitTermination()

    def planned(partials):
        changed = corrections(partials)
        plans.append(changed._jdf.queryExecution().withCachedData().toString())
        return changed

    monkeypatch.setattr(minute_bars, "corrections", planned)
    write_corrected_bars(spark, out, str(tmp_path / "bars"), str(tmp_path / "changes"))
    changes = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert {row.symbol: (row.open, row.close, row.volume, row.old_close, row.old_volume, row.late_prints) for row in changes} == {
        "A": (10.0, 12.0, 10, 10.0, 5, 1),
        None: (7.0, 7.0, 5, None, None, 1),
    }
    bars = spark.read.parquet(str(tmp_path / "bars"))
    assert {(row.symbol, row.close, row.n_ticks) for row in bars.collect()} == {("A", 12.0, 2), ("B", 8.0, 1), (None, 7.0, 1)}
    assert [plan.count("Aggregate [") for plan in plans] == [0]  # the grouped minutes are not computed again


def test_uncommitted_attempts_are_not_read(spark, tmp_path):
    root = str(tmp_path / "log")
    rows = spark.createDataFrame([(1,)], "x long")
    assert append_batch(rows, root, 0) and not append_batch(rows, root, 0)
    rows.write.parquet(f"{root}/batch=1/attempt=torn")
    os.remove(f"{root}/batch=1/attempt=torn/_SUCCESS")
    assert read_batches(spark, root, rows.schema).count() == 1
    assert read_batches(spark, str(tmp_path / "none"), rows.schema).count() == 0
