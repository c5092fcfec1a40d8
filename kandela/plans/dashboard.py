"""Jobs behind the dashboard: universe, stored results, signals, picks and portfolios.

The dashboard never runs a model; it reads the predictions that training stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.operators import serving
from kandela.plans.inputs import table
from kandela.plans.market_data import CLEAN_BARS_SQL, MINUTE_BARS_SQL, STREAM_QUOTES_SQL, quotes
from kandela.schemas import TABLES
from kandela.session import new_folder
from kandela.sources import listing, store
from kandela.sources.listing import build_universe
from kandela.sources.tables import path_exists, table_path

DEFAULT_AS_OF = "2024-12-31 06:00:00"


def universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tradable universe: one row per cleaned listing code."""
    return build_universe(table(spark, data_dir, "exchange_listing"))


def build_universe_to(spark: SparkSession, data_dir: str, table_dir: str, csv_dir: str, backup: DataFrame | None = None) -> DataFrame:
    """Build the universe (falling back to ``backup`` if the listing is unreadable),
    store it at ``table_dir`` and export the CSV to ``csv_dir``."""
    if backup is None:
        raw = table(spark, data_dir, "exchange_listing")
    else:
        raw = listing.read_listing_or_backup(spark, table_path(data_dir, "exchange_listing"), backup)
    uni = build_universe(raw)
    listing.write_universe(uni, table_dir, csv_dir)
    return spark.read.parquet(table_dir)


def stored_universe(spark: SparkSession, data_dir: str, backup: DataFrame | None = None) -> DataFrame:
    """Build and store the universe with its CSV export; returns the stored table."""
    folder = new_folder(spark, "universe")
    return build_universe_to(spark, data_dir, f"{folder}/table", f"{folder}/csv", backup)


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe symbols with their sorted rank, listing rank and a first-ten preview flag."""
    return listing.list_symbols(universe(spark, data_dir))


def model_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each universe symbol's model-bundle file key and the symbol restored from it."""
    key = listing.model_key(F.col("symbol"))
    return universe(spark, data_dir).select("symbol", key.alias("model_key"), listing.symbol_from_key(key).alias("restored"))


def result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored results; none before the first training run has written the table."""
    if not path_exists(spark, table_path(data_dir, "result_store")):
        return spark.createDataFrame([], TABLES["result_store"])
    return table(spark, data_dir, "result_store")


def merged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current stored result per symbol."""
    return store.merge_result_store(result_store(spark, data_dir))


def stored_merged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current result of every symbol as a new store; returns the stored table."""
    folder = new_folder(spark, "merged-results")
    store.write_merged_store(merged_results(spark, data_dir), folder)
    return spark.read.parquet(folder)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with a readable saved model bundle and its stored ensemble metadata."""
    return store.scan_model_catalog(table(spark, data_dir, "model_bundles"))


def lookup_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each universe symbol: its stored result, else its model bundle metadata, else no row."""
    return store.lookup_result(universe(spark, data_dir), merged_results(spark, data_dir), model_catalog(spark, data_dir))


def pending_symbols(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Universe symbols without any stored result (all when forced): the ones still to train."""
    return store.pending_symbols(universe(spark, data_dir), result_store(spark, data_dir), force)


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction call, confidence and band per symbol from its current stored result."""
    return serving.signal_from_probability(merged_results(spark, data_dir))


def top_picks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k universe symbols with the most confident calls in either direction."""
    return serving.top_picks(signals(spark, data_dir), universe(spark, data_dir), k)


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lot valued at its symbol's best quote, with profit and loss and hold-or-sell advice."""
    return serving.value_lots(table(spark, data_dir, "portfolio_lots"), quotes(spark, data_dir), signals(spark, data_dir))


def symbol_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: quote price, stored call and confidence, and the stored RSI and ADX."""
    merged = merged_results(spark, data_dir).select("symbol", "rsi", "adx")
    sig = signals(spark, data_dir).select("symbol", "prediction", "confidence")
    q = quotes(spark, data_dir).select("symbol", "price")
    keys = q.select("symbol").unionByName(merged.select("symbol")).distinct()
    return keys.join(q, "symbol", "left").join(sig, "symbol", "left").join(merged, "symbol", "left")


def compare_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metric rows (price, prediction, confidence, RSI, ADX) per comparison request."""
    return serving.compare_symbols(table(spark, data_dir, "compare_requests"), symbol_facts(spark, data_dir))


def symbol_overview(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Header row per universe symbol: quote, stored call and confidence, market state at ``as_of``."""
    return serving.symbol_overview(universe(spark, data_dir), quotes(spark, data_dir), signals(spark, data_dir), as_of)


# DuckDB statements stating what the jobs above return, over tables registered as views
# under their stored names. Tests compare each job with its statement.

_EDGE = r"'^[\s\pZ\x{FEFF}]+|[\s\pZ\x{FEFF}]+$'"

UNIVERSE_SQL = f"""
WITH lines AS (
    SELECT line_no, regexp_replace(symbol_code, {_EDGE}, '', 'g') AS code,
        regexp_replace(company_name, {_EDGE}, '', 'g') AS name
    FROM exchange_listing
), kept AS (SELECT * FROM lines WHERE code IS NOT NULL AND code <> '' AND lower(code) <> 'nan')
SELECT code, code || '.NS' AS symbol, arg_max_null(name, line_no) AS name, min(line_no) AS position
FROM kept GROUP BY code
"""

SYMBOL_LIST_SQL = "WITH u AS (" + UNIVERSE_SQL + """), r AS (
    SELECT symbol, name, CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS sort_rank,
        CAST(row_number() OVER (ORDER BY position, symbol) AS INTEGER) AS listing_rank FROM u
)
SELECT symbol, name, sort_rank, listing_rank, listing_rank <= 10 AS preview FROM r
"""

MODEL_KEYS_SQL = "WITH u AS (" + UNIVERSE_SQL + """)
SELECT symbol, replace(symbol, '.', '_') AS model_key, regexp_replace(replace(symbol, '.', '_'), '_NS$', '.NS') AS restored
FROM u
"""

MERGED_RESULTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trained_at DESC, run_id DESC) AS rn FROM result_store
) WHERE rn = 1
"""

MODEL_CATALOG_SQL = """
WITH valid AS (
    SELECT *, regexp_replace(regexp_extract(bundle_path, '^bundles/(.+_NS)\\.bundle$', 1), '_NS$', '.NS') AS symbol
    FROM model_bundles
    WHERE regexp_extract(bundle_path, '^bundles/(.+_NS)\\.bundle$', 1) <> '' AND size_bytes > 0 AND layout IS NOT NULL
        AND len(ensemble_models) > 0 AND len(ensemble_models) = len(ensemble_weights)
)
SELECT symbol, bundle_path, layout, features, ensemble_models, ensemble_weights, threshold, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY written_at DESC, bundle_path DESC) AS rn FROM valid
) WHERE rn = 1
"""

PENDING_SYMBOLS_SQL = "WITH u AS (" + UNIVERSE_SQL + """)
SELECT symbol, code FROM u WHERE symbol NOT IN (SELECT symbol FROM result_store WHERE symbol IS NOT NULL)
"""

RESULT_LOOKUP_SQL = "WITH u AS (" + UNIVERSE_SQL + "), m AS (" + MERGED_RESULTS_SQL + "), c AS (" + MODEL_CATALOG_SQL + """)
SELECT u.symbol, 'result' AS source, m.profile, m.p_up, m.threshold, m.ensemble_models, m.ensemble_weights, m.trained_at
FROM u JOIN m ON u.symbol = m.symbol
UNION ALL
SELECT u.symbol, 'bundle', NULL, NULL, c.threshold, c.ensemble_models, c.ensemble_weights, c.written_at
FROM u JOIN c ON u.symbol = c.symbol WHERE u.symbol NOT IN (SELECT symbol FROM m)
"""

SIGNALS_SQL = "WITH m AS (" + MERGED_RESULTS_SQL + """), s AS (
    SELECT symbol, profile, p_up AS p, coalesce(threshold, 0.5) AS thr FROM m
), c AS (
    SELECT symbol, profile, p, thr,
        CASE WHEN p IS NULL THEN NULL WHEN p > thr THEN 'UP' ELSE 'DOWN' END AS prediction,
        CASE WHEN p IS NULL THEN NULL
             WHEN profile = 'two_day' THEN round(100 * greatest(p, 1 - p), 2)
             WHEN p > thr THEN round(100 * (p - thr) / (1 - thr + 1e-9), 2)
             ELSE round(100 * (thr - p) / (thr + 1e-9), 2) END AS confidence
    FROM s
)
SELECT symbol, profile, prediction, round(100 * p, 2) AS prob_up, confidence,
    CASE WHEN confidence IS NULL THEN NULL WHEN confidence < 55 THEN 'low' WHEN confidence < 65 THEN 'medium' ELSE 'high' END AS band
FROM c
"""

TOP_PICKS_SQL = "WITH u AS (" + UNIVERSE_SQL + "), s AS (" + SIGNALS_SQL + """), r AS (
    SELECT s.symbol, s.prediction, coalesce(s.confidence, 0.0) AS confidence FROM s WHERE s.symbol IN (SELECT symbol FROM u)
)
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, symbol) AS INTEGER) AS rank, symbol, prediction, confidence
FROM r ORDER BY confidence DESC, symbol LIMIT 5
"""

QUOTES_SQL = (
    "WITH u AS (" + UNIVERSE_SQL + "), minute AS (" + MINUTE_BARS_SQL + "), clean AS (" + CLEAN_BARS_SQL + """),
syms AS (SELECT symbol FROM u UNION SELECT symbol FROM portfolio_lots),
mq AS (
    SELECT symbol, round(close, 2) AS price, round(coalesce(close - prev, 0.0), 2) AS delta FROM (
        SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY minute_start) AS prev,
            row_number() OVER (PARTITION BY symbol ORDER BY minute_start DESC) AS r FROM minute
    ) WHERE r = 1
),
dq AS (
    SELECT symbol, round(close, 2) AS price, round(coalesce(close - prev, 0.0), 2) AS delta FROM (
        SELECT symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev,
            row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS r FROM clean
    ) WHERE r = 1
)
SELECT s.symbol,
    CASE WHEN mq.price IS NOT NULL THEN 'minute' WHEN dq.price IS NOT NULL THEN 'daily' END AS source,
    CASE WHEN mq.price IS NOT NULL THEN mq.price ELSE dq.price END AS price,
    CASE WHEN mq.price IS NOT NULL THEN mq.delta ELSE dq.delta END AS delta
FROM syms s LEFT JOIN mq ON s.symbol = mq.symbol LEFT JOIN dq ON s.symbol = dq.symbol
"""
)

PORTFOLIO_SQL = "WITH q AS (" + QUOTES_SQL + "), s AS (" + SIGNALS_SQL + """), v AS (
    SELECT l.lot_id, l.portfolio_id, l.symbol, l.qty, l.buy_price, q.price,
        coalesce(q.price, 0.0) * l.qty AS value, l.buy_price * l.qty AS invested, s.prediction, s.confidence
    FROM portfolio_lots l LEFT JOIN q ON l.symbol = q.symbol LEFT JOIN s ON l.symbol = s.symbol
)
SELECT lot_id, portfolio_id, symbol, qty, buy_price, price, value, invested,
    round(value - invested, 2) AS pnl,
    round(CASE WHEN invested = 0 THEN 0.0 ELSE (value - invested) / invested * 100 END, 2) AS pnl_pct,
    CASE WHEN prediction = 'UP' AND confidence > 60 THEN 'Hold' ELSE 'Sell' END AS advice
FROM v
"""

COMPARISON_SQL = "WITH q AS (" + QUOTES_SQL + "), s AS (" + SIGNALS_SQL + "), m AS (" + MERGED_RESULTS_SQL + """),
facts AS (
    SELECT k.symbol, q.price, s.prediction, s.confidence, m.rsi, m.adx
    FROM (SELECT symbol FROM q UNION SELECT symbol FROM m) k
    LEFT JOIN q ON k.symbol = q.symbol LEFT JOIN s ON k.symbol = s.symbol LEFT JOIN m ON k.symbol = m.symbol
),
metrics AS (
    SELECT * FROM (VALUES (1, 'Price'), (2, 'Prediction'), (3, 'Confidence'), (4, 'RSI'), (5, 'ADX')) t(pos, metric)
)
SELECT r.request_id, metrics.metric,
    CASE metrics.metric WHEN 'Price' THEN printf('%.2f', a.price) WHEN 'Prediction' THEN a.prediction
        WHEN 'Confidence' THEN printf('%.2f', a.confidence) WHEN 'RSI' THEN printf('%.2f', a.rsi)
        ELSE printf('%.2f', a.adx) END AS a,
    CASE metrics.metric WHEN 'Price' THEN printf('%.2f', b.price) WHEN 'Prediction' THEN b.prediction
        WHEN 'Confidence' THEN printf('%.2f', b.confidence) WHEN 'RSI' THEN printf('%.2f', b.rsi)
        ELSE printf('%.2f', b.adx) END AS b
FROM compare_requests r CROSS JOIN metrics
LEFT JOIN facts a ON r.symbol_a = a.symbol LEFT JOIN facts b ON r.symbol_b = b.symbol
"""

SYMBOL_OVERVIEW_SQL = "WITH u AS (" + UNIVERSE_SQL + "), q AS (" + QUOTES_SQL + "), s AS (" + SIGNALS_SQL + """),
t AS (SELECT TIMESTAMP '2024-12-31 06:00:00' + INTERVAL 330 MINUTE AS local_time)
SELECT u.symbol, u.name, q.price, q.delta AS change, coalesce(s.confidence, 0.0) AS confidence,
    coalesce(s.prediction, 'N/A') AS prediction,
    isodow(t.local_time) <= 5 AND CAST(t.local_time AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00' AS market_open,
    t.local_time
FROM u CROSS JOIN t LEFT JOIN q ON u.symbol = q.symbol LEFT JOIN s ON u.symbol = s.symbol
"""

STREAM_PORTFOLIO_SQL = "WITH q AS (" + STREAM_QUOTES_SQL + "), s AS (" + SIGNALS_SQL + """), v AS (
    SELECT l.lot_id, l.portfolio_id, l.symbol, l.qty, l.buy_price, q.price,
        coalesce(q.price, 0.0) * l.qty AS value, l.buy_price * l.qty AS invested, s.prediction, s.confidence
    FROM portfolio_lots l LEFT JOIN q ON l.symbol = q.symbol LEFT JOIN s ON l.symbol = s.symbol
)
SELECT lot_id, portfolio_id, symbol, qty, buy_price, price, value, invested,
    round(value - invested, 2) AS pnl,
    round(CASE WHEN invested = 0 THEN 0.0 ELSE (value - invested) / invested * 100 END, 2) AS pnl_pct,
    CASE WHEN prediction = 'UP' AND confidence > 60 THEN 'Hold' ELSE 'Sell' END AS advice
FROM v
"""
