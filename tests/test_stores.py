"""Stored-table steps: universe fallback and export, ingest writes, and the merge law."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from kandela.plans import dashboard, market_data
from kandela.plans.inputs import table
from kandela.sources import listing, store


def test_unreadable_listing_uses_the_whole_backup(spark):
    # A made-up backup listing.
    backup = spark.createDataFrame([(1, "BAK", "Backup Ltd")], "line_no long, symbol_code string, company_name string")
    missing = os.path.join(tempfile.mkdtemp(prefix="kandela-listing-"), "absent.parquet")
    got = listing.build_universe(listing.read_listing_or_backup(spark, missing, backup)).collect()
    assert [(r.code, r.symbol, r.name) for r in got] == [("BAK", "BAK.NS", "Backup Ltd")]


def test_empty_listing_stays_empty(spark):
    folder = tempfile.mkdtemp(prefix="kandela-listing-")
    path = os.path.join(folder, "listing.parquet")
    spark.createDataFrame([], "line_no long, symbol_code string, company_name string").write.parquet(path)
    backup = spark.createDataFrame([(1, "BAK", "Backup Ltd")], "line_no long, symbol_code string, company_name string")
    assert listing.build_universe(listing.read_listing_or_backup(spark, path, backup)).count() == 0


def test_universe_is_stored_and_exported(spark, small_dir):
    work = tempfile.mkdtemp(prefix="kandela-universe-")
    stored = dashboard.build_universe_to(spark, small_dir, os.path.join(work, "universe"), os.path.join(work, "csv"))
    csv = spark.read.option("header", True).csv(os.path.join(work, "csv"))
    assert csv.columns == ["Symbol", "YF Symbol", "Company"]
    assert csv.count() == stored.count() == dashboard.universe(spark, small_dir).count()


def test_ingest_writes_clean_bars_and_quarantine(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="kandela-ingest-")
    clean_dir, quarantine_dir = os.path.join(work, "clean"), os.path.join(work, "quarantine")
    market_data.ingest_daily_bars_to(spark, odd_dir, clean_dir, quarantine_dir)
    clean = spark.read.parquet(clean_dir)
    assert clean.count() == clean.select("symbol", "date").distinct().count() > 0
    assert spark.read.parquet(quarantine_dir).filter(F.col("reason").isNull()).count() == 0


def test_merging_a_batch_into_the_merged_store_is_idempotent(spark, odd_dir):
    whole = table(spark, odd_dir, "result_store")
    batch = whole.orderBy(F.col("trained_at").desc()).limit(2).withColumn("run_id", F.col("run_id") + 1000)
    once = store.merge_batch(store.merge_result_store(whole), batch)
    direct = store.merge_batch(whole, batch)
    twice = store.merge_batch(once, batch)
    key = ["symbol"]

    def as_rows(df):
        return sorted(tuple(r) for r in df.select(*key, "run_id", "trained_at").collect())

    assert as_rows(once) == as_rows(direct) == as_rows(twice)
    assert once.count() == whole.select("symbol").distinct().count()


def test_truncated_listing_uses_the_whole_backup(spark, tmp_path):
    # A made-up backup listing and a file cut off in the middle.
    backup = spark.createDataFrame([(1, "BAK", "Backup Ltd")], "line_no long, symbol_code string, company_name string")
    path = tmp_path / "listing.parquet"
    path.write_bytes(b"PAR1" + b"x" * 50)
    assert [row.code for row in listing.build_universe(listing.read_listing_or_backup(spark, str(path), backup)).collect()] == ["BAK"]


def test_lookup_works_before_any_result_is_stored(spark, small_dir, tmp_path):
    for name in ("exchange_listing", "model_bundles"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(small_dir, f"{name}.parquet"))
    found = dashboard.lookup_result(spark, str(tmp_path)).collect()
    assert found and {row.source for row in found} == {"bundle"}
    assert dashboard.pending_symbols(spark, str(tmp_path)).count() == dashboard.universe(spark, str(tmp_path)).count()
