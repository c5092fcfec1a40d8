"""The append-only result store and the saved-model catalog.

Training runs append one row per symbol and run; replayed checkpoints append exact
copies. Readers collapse the store to the current row per symbol (latest ``trained_at``,
then largest ``run_id``), which makes merging idempotent: merging a batch into the
current view equals merging it into the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.sources.listing import symbol_from_key

STORE_ORDER = ("trained_at", "run_id")
BUNDLE_PATTERN = r"^bundles/(.+_NS)\.bundle$"


def merge_result_store(store: DataFrame) -> DataFrame:
    """One row per symbol: the row with the latest ``trained_at``, then larger ``run_id``.

    Rows are collapsed with a keyed aggregation (map-side partial ``max_by``), so a symbol
    with many runs never gathers them in one place.
    """
    payload = F.struct(*[F.col(c) for c in store.columns])
    key = F.struct(*[F.col(c) for c in STORE_ORDER])
    return store.groupBy("symbol").agg(F.max_by(payload, key).alias("_r")).select("_r.*")


def merge_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge newly written results into the current per-symbol view."""
    return merge_result_store(current.unionByName(batch, allowMissingColumns=True))


def write_store_rows(rows: DataFrame, store_dir: str) -> None:
    """Append result rows to the store; nothing already stored is rewritten."""
    rows.write.mode("append").parquet(store_dir)


def write_merged_store(merged: DataFrame, out_dir: str) -> None:
    """Write the merged view (one row per symbol) as a new table at ``out_dir``."""
    merged.repartition("symbol").write.mode("errorifexists").parquet(out_dir)


def scan_model_catalog(bundles: DataFrame) -> DataFrame:
    """Symbols with a readable model bundle and its stored metadata.

    Valid files are named ``bundles/<key>.bundle`` with a key ending in ``_NS``, are
    non-empty, have a layout, and list as many weights as members (at least one). Broken
    and stray files are skipped. Two bundles of one symbol: the later ``written_at``, then
    the larger path, wins.
    """
    key = F.regexp_extract("bundle_path", BUNDLE_PATTERN, 1)
    valid = (
        (key != "")
        & (F.col("size_bytes") > 0)
        & F.col("layout").isNotNull()
        & (F.size("ensemble_models") > 0)
        & (F.size("ensemble_models") == F.size("ensemble_weights"))
    )
    rows = bundles.filter(valid).withColumn("symbol", symbol_from_key(key))
    cols = ["symbol", "bundle_path", "layout", "features", "ensemble_models", "ensemble_weights", "threshold", "written_at"]
    payload = F.struct(*[F.col(c) for c in cols])
    return (
        rows.groupBy("symbol")
        .agg(F.max_by(payload, F.struct("written_at", "bundle_path")).alias("_r"))
        .select("_r.*")
    )


def pending_symbols(universe: DataFrame, store: DataFrame, force: bool = False) -> DataFrame:
    """Universe symbols with no stored result of any run or profile (all when forced)."""
    out = universe.select("symbol", "code")
    if force:
        return out
    return out.join(store.select("symbol"), "symbol", "left_anti")


def lookup_result(universe: DataFrame, merged: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each universe symbol: its stored result, else its bundle metadata, else no row."""
    syms = universe.select("symbol")
    from_result = syms.join(merged, "symbol").select(
        "symbol",
        F.lit("result").alias("source"),
        "profile",
        "p_up",
        "threshold",
        "ensemble_models",
        "ensemble_weights",
        "trained_at",
    )
    from_bundle = (
        syms.join(merged.select("symbol"), "symbol", "left_anti")
        .join(catalog, "symbol")
        .select(
            "symbol",
            F.lit("bundle").alias("source"),
            F.lit(None).cast("string").alias("profile"),
            F.lit(None).cast("double").alias("p_up"),
            "threshold",
            "ensemble_models",
            "ensemble_weights",
            F.col("written_at").alias("trained_at"),
        )
    )
    return from_result.unionByName(from_bundle)
