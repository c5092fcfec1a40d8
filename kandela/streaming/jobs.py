"""Stream jobs run to completion over the stored trade feed.

Each job starts its streams with an ``availableNow`` trigger, so the whole feed is read
and the streams stop; outputs and checkpoints go to a fresh folder under the session's
checkpoint folder. In production the same start functions take a processing-time trigger
(quotes update at least once a minute) and restart from their checkpoints.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from kandela.plans.dashboard import signals
from kandela.plans.inputs import table
from kandela.session import checkpoint_dir, prepare
from kandela.sources.tables import table_path
from kandela.streaming.latest_quote import read_latest_quotes, start_latest_quote
from kandela.streaming.minute_bars import read_minute_bars, start_minute_bars, write_corrected_bars
from kandela.streaming.portfolio import read_valuations, start_portfolio


def _workdir(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), f"streams-{uuid.uuid4().hex}")


def run_minute_bars(spark: SparkSession, data_dir: str, work: str) -> str:
    """Read the whole stored feed as a stream, whether it is one file or a folder of files."""
    out = os.path.join(work, "minute")
    folder, name = os.path.split(table_path(data_dir, "ticks"))
    # A stream takes a single file only by a pattern; this one matches the table's exact name.
    feed = os.path.join(folder, f"{{{name}}}")
    start_minute_bars(prepare(spark), feed, out, os.path.join(work, "ckpt-minute")).awaitTermination()
    return out


def run_latest_quote(spark: SparkSession, data_dir: str, work: str) -> str:
    bars = run_minute_bars(spark, data_dir, work)
    out = os.path.join(work, "quotes")
    q = start_latest_quote(spark, bars, out, os.path.join(work, "ckpt-quotes"))
    q.awaitTermination()
    return out


def stream_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars of the whole feed read as a stream, re-sent and late prints ignored."""
    work = _workdir(spark)
    return read_minute_bars(spark, run_minute_bars(spark, data_dir, work))


def correct_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published minute bar that late prints changed, before and after. The corrected
    bars are stored beside the stream's output, by date, and so are the changes."""
    work = _workdir(spark)
    bars = run_minute_bars(spark, data_dir, work)
    changes = os.path.join(work, "changes")
    write_corrected_bars(spark, bars, os.path.join(work, "corrected"), changes)
    return spark.read.parquet(changes)


def stream_latest_quote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's final quote after the minute-bar stream has been read."""
    work = _workdir(spark)
    return read_latest_quotes(spark, run_latest_quote(spark, data_dir, work))


def stream_portfolio_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lot valued at its symbol's final streamed quote, with hold-or-sell advice."""
    work = _workdir(spark)
    quotes = run_latest_quote(spark, data_dir, work)
    lots = table(spark, data_dir, "portfolio_lots")
    sig = signals(spark, data_dir)
    out = os.path.join(work, "valuations")
    q = start_portfolio(spark, quotes, lots, sig, out, os.path.join(work, "ckpt-portfolio"))
    q.awaitTermination()
    return read_valuations(spark, out, lots, sig)
