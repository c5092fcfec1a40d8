"""Vendor daily bars: adjustment, de-duplication, cleaning and quarantine.

Raw vendor bars arrive with repeated fetches, restated bars, NaN and infinite prices and
stock-split jumps. ``clean_daily_bars`` turns them into one adjusted bar per symbol and
date. De-duplication is a keyed aggregation on (symbol, date) with map-side partial
aggregates; the de-duplicated bars are then hash-partitioned on ``symbol`` once, and the
per-symbol windows of every indicator downstream reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandela.functions.numeric import finite
from kandela.sources.tables import require_columns

HISTORY_START = dt.date(2014, 1, 1)
DEFAULT_INDEX_SYMBOL = "^SYNX50"
PRICE_COLUMNS = ["open", "high", "low", "close"]


def adjust_prices(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Scale open, high, low and close by ``adj_close/close`` row by row.

    One output row per input row. Where the ratio is undefined (close or adj_close
    missing, NaN, infinite, or close 0) the four prices are NULL; a NaN or infinite price
    becomes NULL. Volume and the keys are unchanged.
    """
    require_columns(raw, ["symbol", "date", "fetched_at", "adj_close", "volume", *PRICE_COLUMNS], "daily bars")
    ratio = adjustment_ratio()
    return raw.select(
        "symbol",
        "date",
        "fetched_at",
        *[finite(F.col(c) * ratio).alias(c) for c in PRICE_COLUMNS],
        "volume",
        *keep,
    )


def symbol_partitions(spark) -> int:
    """Partitions for per-symbol work: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def adjustment_ratio() -> F.Column:
    """``adj_close/close``, NULL unless both are finite and close is not 0."""
    close, adj = F.col("close"), F.col("adj_close")
    defined = finite(close).isNotNull() & finite(adj).isNotNull() & (close != 0)
    return F.when(defined, adj / close)


def _latest_fetch(raw: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row with the latest ``fetched_at`` (ties are identical copies)."""
    payload = F.struct(*[F.col(c) for c in raw.columns if c not in keys])
    return (
        raw.groupBy(*keys)
        .agg(F.max_by(payload, "fetched_at").alias("_row"))
        .select(*keys, "_row.*")
    )


def _valid(df: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in [*PRICE_COLUMNS, "volume"]:
        ok = ok & F.col(c).isNotNull()
    return df.filter(ok)


def clean_daily_bars(
    raw: DataFrame, start: dt.date = HISTORY_START, partition_by_symbol: bool = True, with_raw_count: bool = False
) -> DataFrame:
    """Clean, split-adjusted bars: one row per (symbol, date) from ``start`` on.

    Keeps the latest fetch of each bar, adjusts prices, and drops bars with a missing,
    NaN or infinite adjusted price or volume. Symbols are kept exactly as stored and
    weekend sessions stay. The result is hash-partitioned by ``symbol``.

    ``with_raw_count`` adds ``raw_bars``: the symbol's distinct dates before invalid bars
    are dropped, the history gate's measure, counted in the same pass.
    """
    require_columns(raw, ["symbol", "date", "fetched_at", "adj_close", "volume", *PRICE_COLUMNS], "daily bars")
    recent = raw.filter(F.col("date") >= F.lit(start))
    # De-duplicate first: the keyed aggregation on (symbol, date) collapses repeated
    # fetches map-side, so a symbol fetched many times never lands whole in one task.
    latest = _latest_fetch(recent, ["symbol", "date"])
    if partition_by_symbol:
        # Then one shuffle on symbol, with at most one row per symbol and date, serves every
        # per-symbol window later. The partition count is explicit: the window work is
        # CPU-bound, so adaptive coalescing by shuffled bytes must not collapse the symbols
        # into a few tasks.
        latest = latest.repartition(symbol_partitions(raw.sparkSession), "symbol")
    extra = []
    if with_raw_count:
        whole = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        latest = latest.withColumn("raw_bars", F.count(F.lit(1)).over(whole))
        extra = ["raw_bars"]
    return _valid(adjust_prices(latest, keep=extra)).select("symbol", "date", *PRICE_COLUMNS, "volume", *extra)


def quarantine_daily_bars(raw: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """Rows of the raw bars that the clean table leaves out, each with a reason.

    ``too_old``: a date before ``start``. ``superseded``: an older fetch of a bar that was fetched again later.
    ``copy``: a repeat of the kept fetch (rows equal in symbol, date and fetch time are
    identical). ``invalid``: the kept fetch, dropped for a missing, NaN or infinite
    adjusted price or volume.

    One pass over the bars: identical copies collapse to one row and a count before any
    shuffle, so a huge group of copies never lands in one task, and are emitted again from
    the count.
    """
    counted = raw.groupBy(*raw.columns).agg(F.count("*").cast("int").alias("_n"))
    latest = F.max("fetched_at").over(Window.partitionBy("symbol", "date"))
    invalid = F.col("volume").isNull()
    for c in PRICE_COLUMNS:
        invalid = invalid | finite(F.col(c) * adjustment_ratio()).isNull()
    kept_fetch = F.concat(
        F.array_repeat(F.lit("invalid"), F.when(invalid, 1).otherwise(0)), F.array_repeat(F.lit("copy"), F.col("_n") - 1)
    )
    reasons = (
        F.when(F.col("date") < F.lit(start), F.array_repeat(F.lit("too_old"), F.col("_n")))
        .when(F.col("fetched_at") < F.col("_latest"), F.array_repeat(F.lit("superseded"), F.col("_n")))
        .otherwise(kept_fetch)
    )
    return counted.withColumn("_latest", latest).select(*raw.columns, F.explode(reasons).alias("reason"))


def clean_index_bars(raw: DataFrame, symbol: str = DEFAULT_INDEX_SYMBOL, start: dt.date = HISTORY_START) -> DataFrame:
    """The benchmark index cleaned like stock bars: one row per date, possibly empty."""
    rows = raw.filter((F.col("symbol") == F.lit(symbol)) & (F.col("date") >= F.lit(start)))
    latest = _latest_fetch(rows, ["symbol", "date"])
    return _valid(adjust_prices(latest)).select("date", *PRICE_COLUMNS, "volume")


def min_history_gate(raw: DataFrame, min_bars: int = 400, start: dt.date = HISTORY_START) -> DataFrame:
    """Raw history length per symbol: distinct dates from ``start``, counted before cleaning.

    Repeated and restated rows count once and rows with NaN prices count. ``kept`` is true
    from ``min_bars`` on. Distinct dates are counted exactly, with map-side partial
    aggregation on (symbol, date).
    """
    in_range = F.when(F.col("date") >= F.lit(start), F.col("date"))
    return (
        raw.groupBy("symbol")
        .agg(F.count_distinct(in_range).alias("raw_bars"))
        .withColumn("kept", F.col("raw_bars") >= F.lit(min_bars))
    )


def read_bars(
    spark,
    path: str,
    symbols: list[str] | None = None,
    start: dt.date = HISTORY_START,
    end: dt.date | None = None,
) -> DataFrame:
    """Raw daily bars from ``start`` up to ``end`` (exclusive), optionally for some symbols.

    The filters are plain column predicates on the scan, so Parquet skips row groups and
    partitions outside them.
    """
    from kandela.schemas import RAW_BARS

    df = spark.read.schema(RAW_BARS).parquet(path).filter(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("date") < F.lit(end))
    if symbols is not None:
        df = df.filter(F.col("symbol").isin(list(symbols)))
    return df


def bars_from_wide(wide: DataFrame, tickers: list[str], fields: tuple[str, ...] = ("open", "high", "low", "close", "adj_close", "volume"), sep: str = "|") -> DataFrame:
    """Long bars from a wide vendor frame with one column per field and ticker
    (``close|ABC.NS``): each ticker becomes rows with a ``symbol`` column.

    Done with ``inline`` over one struct per ticker, a projection without a shuffle.
    """
    keep = [c for c in wide.columns if sep not in c]
    per_ticker = [
        F.struct(F.lit(t).alias("symbol"), *[F.col(f"`{f}{sep}{t}`").alias(f) for f in fields]) for t in tickers
    ]
    return wide.select(*keep, F.inline(F.array(*per_ticker)))


def write_clean_bars(clean: DataFrame, out_dir: str) -> None:
    """Store clean bars keyed by (symbol, date): partitioned by symbol hash, sorted within files."""
    clean.sortWithinPartitions("symbol", "date").write.mode("errorifexists").parquet(out_dir)
