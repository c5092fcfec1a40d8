"""Jobs over raw market data: ingestion, resampling, quotes and session flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.operators.serving import quote_with_fallback
from kandela.operators.ticks import latest_quote, market_session_flags, recent_bars, resample
from kandela.plans.inputs import clean_bars, clean_index, raw_bars, table
from kandela.session import new_folder
from kandela.sources.bars import (
    DEFAULT_INDEX_SYMBOL,
    adjust_prices,
    min_history_gate,
    quarantine_daily_bars,
    write_clean_bars,
)
from kandela.sources.listing import build_universe


def adjust_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw daily bar with its prices scaled by ``adj_close/close``."""
    return adjust_prices(raw_bars(spark, data_dir)).select(
        "symbol", "date", "fetched_at", "open", "high", "low", "close", "volume"
    )


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, adjusted daily bars: one row per symbol and date."""
    return clean_bars(spark, data_dir)


def ingest_daily_bars_to(spark: SparkSession, data_dir: str, clean_dir: str, quarantine_dir: str) -> None:
    """Write the clean bars table and the quarantined raw rows with their reasons."""
    write_clean_bars(clean_bars(spark, data_dir), clean_dir)
    quarantine_daily_bars(raw_bars(spark, data_dir)).write.mode("errorifexists").parquet(quarantine_dir)


def stored_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean daily bars and, beside them, the quarantined rows; returns the stored bars."""
    folder = new_folder(spark, "daily-bars")
    ingest_daily_bars_to(spark, data_dir, f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/clean")


def daily_bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily bars that the clean table leaves out, each with its reason: a date before
    the history's start, an older fetch of a restated bar, a copy, or an invalid value."""
    return quarantine_daily_bars(raw_bars(spark, data_dir))


def bar_reconciliation(spark: SparkSession, data_dir: str, tolerance_pct: float = 1.0) -> DataFrame:
    """Vendor daily close (latest fetch, as traded) against the close resampled from trade
    prints, for every symbol on every date that the trade feed covers.

    ``status`` is ``agrees``, ``gap`` (beyond ``tolerance_pct``), ``bad_vendor_close``
    (missing, NaN or 0), ``no_vendor_bar`` or ``no_prints``; ``gap_pct`` is null unless
    both closes are usable."""
    raw = raw_bars(spark, data_dir)
    prints = resample(table(spark, data_dir, "ticks"), "day").select("symbol", "date", F.col("close").alias("print_close"))
    covered = F.broadcast(prints.select("date").distinct())  # at most one row for each day of the calendar
    vendor = raw.join(covered, "date", "left_semi").groupBy("symbol", "date").agg(F.max_by("close", "fetched_at").alias("vendor_close"), F.lit(True).alias("_vendor"))
    joined = vendor.join(prints, ["symbol", "date"], "full")
    close = F.when(~F.isnan("vendor_close"), F.col("vendor_close"))
    gap = F.lit(100.0) * F.try_divide(F.col("print_close") - close, close)
    status = (
        F.when(F.col("_vendor").isNull(), "no_vendor_bar")
        .when(F.col("print_close").isNull(), "no_prints")
        .when(F.col("gap_pct").isNull(), "bad_vendor_close")
        .when(F.abs("gap_pct") > tolerance_pct, "gap")
        .otherwise("agrees")
    )
    return joined.withColumn("gap_pct", gap).withColumn("status", status).drop("_vendor")


def ingest_index_bars(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_INDEX_SYMBOL) -> DataFrame:
    """The benchmark index cleaned like stock bars, one row per date (may be empty)."""
    return clean_index(spark, data_dir, symbol)


def ingest_index_bars_to(spark: SparkSession, data_dir: str, out_dir: str, symbol: str = DEFAULT_INDEX_SYMBOL) -> None:
    clean_index(spark, data_dir, symbol).coalesce(1).write.mode("errorifexists").parquet(out_dir)


def stored_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean index bars; returns the stored table."""
    folder = new_folder(spark, "index-bars")
    ingest_index_bars_to(spark, data_dir, folder)
    return spark.read.parquet(folder)


def min_history_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily history per symbol (distinct dates since 2014) and whether it reaches 400."""
    return min_history_gate(raw_bars(spark, data_dir))


def resample_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol from all trade prints."""
    return resample(table(spark, data_dir, "ticks"), "minute")


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol and UTC date from trade prints."""
    return resample(table(spark, data_dir, "ticks"), "day")


def recent_daily_bars(spark: SparkSession, data_dir: str, sessions: int = 5) -> DataFrame:
    """Each symbol's clean bars of its five latest dates."""
    return recent_bars(clean_bars(spark, data_dir), sessions)


def latest_quote_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last daily close per symbol and its change from the previous bar."""
    return latest_quote(recent_bars(clean_bars(spark, data_dir), 5))


def market_session_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each print's local exchange time and whether the market was open then."""
    return market_session_flags(table(spark, data_dir, "ticks"))


def quote_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that need a quote: the universe and every symbol held in a lot."""
    universe = build_universe(table(spark, data_dir, "exchange_listing")).select("symbol")
    held = table(spark, data_dir, "portfolio_lots").select("symbol")
    return universe.unionByName(held).distinct()


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best available quote per symbol: minute bars, else daily bars, else none."""
    minute = latest_quote(resample(table(spark, data_dir, "ticks"), "minute"), order_col="minute_start")
    daily = latest_quote(recent_bars(clean_bars(spark, data_dir), 5))
    return quote_with_fallback(quote_symbols(spark, data_dir), minute, daily)



# DuckDB statements stating what the jobs above return, over tables registered as views
# under their stored names. Tests compare each job with its statement.

CLEAN_BARS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC) AS rn
    FROM daily_bars WHERE date >= DATE '2014-01-01'
), adjusted AS (
    SELECT symbol, date,
        CASE WHEN isfinite(open * _ratio) THEN open * _ratio END AS open,
        CASE WHEN isfinite(high * _ratio) THEN high * _ratio END AS high,
        CASE WHEN isfinite(low * _ratio) THEN low * _ratio END AS low,
        CASE WHEN isfinite(close * _ratio) THEN close * _ratio END AS close,
        volume
    FROM (SELECT *, CASE WHEN isfinite(close) AND isfinite(adj_close) AND close <> 0 THEN adj_close / close END AS _ratio
          FROM ranked WHERE rn = 1)
)
SELECT symbol, date, open, high, low, close, volume FROM adjusted
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""

ADJUSTED_PRICES_SQL = """
SELECT symbol, date, fetched_at,
    CASE WHEN isfinite(open * _ratio) THEN open * _ratio END AS open,
    CASE WHEN isfinite(high * _ratio) THEN high * _ratio END AS high,
    CASE WHEN isfinite(low * _ratio) THEN low * _ratio END AS low,
    CASE WHEN isfinite(close * _ratio) THEN close * _ratio END AS close,
    volume
FROM (SELECT *, CASE WHEN isfinite(close) AND isfinite(adj_close) AND close <> 0 THEN adj_close / close END AS _ratio
      FROM daily_bars)
"""

CLEAN_INDEX_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC) AS rn
    FROM index_bars WHERE symbol = '^SYNX50' AND date >= DATE '2014-01-01'
), adjusted AS (
    SELECT date,
        CASE WHEN isfinite(open * _ratio) THEN open * _ratio END AS open,
        CASE WHEN isfinite(high * _ratio) THEN high * _ratio END AS high,
        CASE WHEN isfinite(low * _ratio) THEN low * _ratio END AS low,
        CASE WHEN isfinite(close * _ratio) THEN close * _ratio END AS close,
        volume
    FROM (SELECT *, CASE WHEN isfinite(close) AND isfinite(adj_close) AND close <> 0 THEN adj_close / close END AS _ratio
          FROM ranked WHERE rn = 1)
)
SELECT * FROM adjusted
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
"""

HISTORY_GATE_SQL = """
SELECT symbol,
    CAST(count(DISTINCT CASE WHEN date >= DATE '2014-01-01' THEN date END) AS BIGINT) AS raw_bars,
    count(DISTINCT CASE WHEN date >= DATE '2014-01-01' THEN date END) >= 400 AS kept
FROM daily_bars GROUP BY symbol
"""

_FIRST_PRINTS = """
WITH first_rows AS (
    SELECT tick_id, arg_min_null(struct_pack(symbol, ts, price, volume), received_at) AS p
    FROM ticks GROUP BY tick_id
), prints AS (
    SELECT tick_id, p.symbol AS symbol, p.ts AS ts, p.price AS price, p.volume AS volume
    FROM first_rows WHERE p.price IS NOT NULL
)
"""

MINUTE_BARS_SQL = _FIRST_PRINTS + """
SELECT symbol, date_trunc('minute', timezone('UTC', ts)) AS minute_start,
    arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (ts, tick_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_ticks
FROM prints GROUP BY 1, 2
"""

DAILY_BARS_FROM_PRINTS_SQL = _FIRST_PRINTS + """
SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS date,
    arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (ts, tick_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_ticks
FROM prints GROUP BY 1, 2
"""

RECENT_DAILY_BARS_SQL = "WITH clean AS (" + CLEAN_BARS_SQL + """)
SELECT symbol, date, open, high, low, close, volume FROM (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY date DESC) AS r FROM clean
) WHERE r <= 5
"""

LATEST_DAILY_QUOTE_SQL = "WITH clean AS (" + CLEAN_BARS_SQL + """), ordered AS (
    SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev,
        row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS r FROM clean
)
SELECT symbol, date, round(close, 2) AS price, round(coalesce(close - prev, 0.0), 2) AS delta
FROM ordered WHERE r = 1
"""

SESSION_FLAGS_SQL = """
WITH prints AS (SELECT tick_id, arg_min_null(ts, received_at) AS ts FROM ticks GROUP BY tick_id),
local AS (SELECT tick_id, ts, CAST(timezone('UTC', ts) AS TIMESTAMP) + INTERVAL 330 MINUTE AS local_ts FROM prints)
SELECT tick_id, ts, local_ts,
    isodow(local_ts) <= 5 AND CAST(local_ts AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00' AS is_open
FROM local
"""

QUARANTINE_SQL = """
WITH recent AS (SELECT * FROM daily_bars WHERE date >= DATE '2014-01-01'),
ranked AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY symbol, date) AS latest,
        row_number() OVER (PARTITION BY symbol, date, fetched_at) AS copy_no,
        CASE WHEN isfinite(close) AND isfinite(adj_close) AND close <> 0 THEN adj_close / close END AS _ratio
    FROM recent
)
SELECT symbol, date, open, high, low, close, adj_close, volume, fetched_at,
    CASE WHEN fetched_at < latest THEN 'superseded' WHEN copy_no > 1 THEN 'copy' ELSE 'invalid' END AS reason
FROM ranked
WHERE fetched_at < latest OR copy_no > 1 OR volume IS NULL OR NOT coalesce(isfinite(open * _ratio), false)
    OR NOT coalesce(isfinite(high * _ratio), false) OR NOT coalesce(isfinite(low * _ratio), false)
    OR NOT coalesce(isfinite(close * _ratio), false)
UNION ALL
SELECT symbol, date, open, high, low, close, adj_close, volume, fetched_at, 'too_old' FROM daily_bars WHERE date < DATE '2014-01-01'
"""

STREAM_MINUTE_BARS_SQL = """
WITH first_rows AS (
    SELECT tick_id, arg_min_null(struct_pack(symbol, ts, price, volume, received_at), received_at) AS p
    FROM ticks GROUP BY tick_id
), prints AS (
    SELECT tick_id, p.symbol AS symbol, p.ts AS ts, p.price AS price, p.volume AS volume
    FROM first_rows
    WHERE p.price IS NOT NULL AND timezone('UTC', p.received_at) <= date_trunc('minute', timezone('UTC', p.ts)) + INTERVAL 11 MINUTE
)
SELECT symbol, date_trunc('minute', timezone('UTC', ts)) AS minute_start,
    arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (ts, tick_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_ticks
FROM prints GROUP BY 1, 2
"""

STREAM_QUOTES_SQL = "WITH b AS (" + STREAM_MINUTE_BARS_SQL + """), o AS (
    SELECT symbol, minute_start, close, lag(close) OVER (PARTITION BY symbol ORDER BY minute_start) AS prev,
        row_number() OVER (PARTITION BY symbol ORDER BY minute_start DESC) AS r
    FROM b
)
SELECT symbol, minute_start AS as_of, round(close, 2) AS price, round(coalesce(close - prev, 0.0), 2) AS delta FROM o WHERE r = 1
"""

BAR_RECONCILIATION_SQL = "WITH p AS (" + DAILY_BARS_FROM_PRINTS_SQL + """), v AS (
    SELECT symbol, date, arg_max_null(close, fetched_at) AS vendor_close, true AS known
    FROM daily_bars WHERE date IN (SELECT date FROM p) GROUP BY symbol, date
), j AS (
    SELECT coalesce(v.symbol, p.symbol) AS symbol, coalesce(v.date, p.date) AS date, vendor_close, p.close AS print_close, known,
        CASE WHEN NOT isnan(vendor_close) THEN 100 * (p.close - vendor_close) / nullif(vendor_close, 0) END AS gap_pct
    FROM v FULL JOIN p ON v.symbol = p.symbol AND v.date = p.date
)
SELECT symbol, date, vendor_close, print_close, gap_pct,
    CASE WHEN known IS NULL THEN 'no_vendor_bar' WHEN print_close IS NULL THEN 'no_prints'
        WHEN gap_pct IS NULL THEN 'bad_vendor_close' WHEN abs(gap_pct) > 1.0 THEN 'gap' ELSE 'agrees' END AS status
FROM j
"""
