"""Trade prints to price bars, recent bars and latest quotes.

A print is a distinct ``tick_id``; of the rows sharing a ``tick_id`` only the one received
first counts, whatever its symbol or trade time. De-duplication is a keyed aggregation
on ``tick_id`` (evenly spread), and bars are a second keyed aggregation on (symbol,
interval) with map-side partial aggregates, so a hot symbol spreads over its many
minutes or days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
SECONDS_PER_DAY = 86_400


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute of a timestamp, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_MINUTE) * MICROS_PER_MINUTE)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def first_copies(ticks: DataFrame) -> DataFrame:
    """One row per print (``tick_id``): the row received first."""
    payload = F.struct("symbol", "ts", "price", "volume", "received_at")
    return ticks.groupBy("tick_id").agg(F.min_by(payload, "received_at").alias("_p")).select("tick_id", "_p.*")


def resample(ticks: DataFrame, interval: str = "minute", out_col: str | None = None) -> DataFrame:
    """OHLCV bars per symbol and UTC ``minute`` or ``day`` from trade prints.

    Open and close are the first and last prices ordered by (ts, tick_id); NULL prices are
    ignored; ``n_ticks`` counts prints. One row per group with at least one priced print.
    """
    if interval == "minute":
        bucket, out_col = utc_minute(F.col("ts")), out_col or "minute_start"
    elif interval == "day":
        bucket, out_col = utc_date(F.col("ts")), out_col or "date"
    else:
        raise ValueError("interval must be 'minute' or 'day'")
    prints = first_copies(ticks).filter(F.col("price").isNotNull()).withColumn(out_col, bucket)
    # One number that orders by trade time, then id. Unlike a struct it is aggregated by
    # hashing, without sorting the feed.
    order = F.expr("cast(unix_micros(ts) as decimal(19, 0)) * 10000000000000000000BD + tick_id")
    return prints.groupBy("symbol", out_col).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_ticks"),
    )


def recent_bars(bars: DataFrame, sessions: int, order_col: str = "date", by_date_of: str | None = None) -> DataFrame:
    """Each symbol's rows of its ``sessions`` latest dates.

    ``by_date_of`` names a timestamp column whose UTC date defines the sessions (minute
    bars); otherwise ``order_col`` is the date. Uses a dense rank, so Spark applies a
    per-partition group limit before the shuffle.
    """
    if by_date_of is None:
        rank = F.dense_rank().over(Window.partitionBy("symbol").orderBy(F.col(order_col).desc()))
        return bars.withColumn("_r", rank).filter(F.col("_r") <= sessions).drop("_r")
    day = utc_date(F.col(by_date_of))
    dated = bars.withColumn("_d", day)
    rank = F.dense_rank().over(Window.partitionBy("symbol").orderBy(F.col("_d").desc()))
    return dated.withColumn("_r", rank).filter(F.col("_r") <= sessions).drop("_r", "_d")


def latest_quote(bars: DataFrame, order_col: str = "date") -> DataFrame:
    """Last close per symbol and its change from the previous bar, both to 2 places.

    The change is computed unrounded and is 0 for a symbol with a single bar. Only the
    two newest bars of each symbol are kept (a group limit), then aggregated.
    """
    w = Window.partitionBy("symbol").orderBy(F.col(order_col).desc())
    two = bars.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    agg = two.groupBy("symbol").agg(
        F.max(order_col).alias(order_col),
        F.max_by("close", order_col).alias("_last"),
        F.min_by("close", order_col).alias("_first"),
        F.count("*").alias("_n"),
    )
    delta = F.when(F.col("_n") > 1, F.col("_last") - F.col("_first")).otherwise(F.lit(0.0))
    return agg.select(
        "symbol", order_col, F.round(F.col("_last"), 2).alias("price"), F.round(delta, 2).alias("delta")
    )


def market_session_flags(ticks: DataFrame, zone: str = "Asia/Kolkata", open_at: str = "09:15:00", close_at: str = "15:30:00") -> DataFrame:
    """One row per ``tick_id``: trade time, local exchange time and whether the market
    was open (Monday to Friday, both session ends included, to the microsecond).

    The trade time is that of the copy received first; of copies received together, the
    earliest one."""
    first = F.min(F.struct("received_at", "ts")).alias("first")
    prints = ticks.groupBy("tick_id").agg(first).select("tick_id", "first.ts")
    return prints.select("tick_id", "ts", *session_columns(F.col("ts"), zone, open_at, close_at))


def _seconds(hhmmss: str) -> int:
    h, m, s = (int(p) for p in hhmmss.split(":"))
    return h * 3600 + m * 60 + s


def session_columns(ts: Column, zone: str = "Asia/Kolkata", open_at: str = "09:15:00", close_at: str = "15:30:00") -> list[Column]:
    """``local_ts`` (zone time without zone) and ``is_open`` for a UTC timestamp column.

    Assumes a UTC session time zone, which every job sets.
    """
    local = F.from_utc_timestamp(ts, zone)
    micros_of_day = F.unix_micros(local) - F.unix_micros(F.date_trunc("day", local))
    lo, hi = _seconds(open_at) * 1_000_000, _seconds(close_at) * 1_000_000
    weekday = F.weekday(local) < 5
    is_open = weekday & micros_of_day.between(lo, hi)
    return [local.cast("timestamp_ntz").alias("local_ts"), is_open.alias("is_open")]
