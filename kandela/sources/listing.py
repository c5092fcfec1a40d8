"""The tradable universe from the exchange listing file.

The listing has padded codes, junk lines, repeated lines and renamed companies. The
universe keeps one row per trimmed code: the last name wins and the first position is
kept. When the listing cannot be read at all, a backup table is used whole instead.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.sources.tables import require_columns

EXCHANGE_SUFFIX = ".NS"
# Leading or trailing white space of any kind: ASCII, tabs, and Unicode space separators.
EDGE_SPACE = r"(?U)^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def trim_all(c) -> F.Column:
    return F.regexp_replace(c, EDGE_SPACE, "")


def build_universe(listing: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """``(code, symbol, name, position)``: one row per distinct trimmed code.

    Codes that are NULL, empty or ``nan`` (any case) after trimming are junk. ``name`` is
    the trimmed name on the code's line with the largest ``line_no``; ``position`` is its
    smallest ``line_no``. Case and inner characters of codes are kept.
    """
    require_columns(listing, ["line_no", "symbol_code", "company_name"], "listing")
    rows = listing.select(
        "line_no", trim_all(F.col("symbol_code")).alias("code"), trim_all(F.col("company_name")).alias("name")
    )
    rows = rows.filter(F.col("code").isNotNull() & (F.col("code") != "") & (F.lower(F.col("code")) != "nan"))
    per_code = rows.groupBy("code").agg(
        F.max_by(F.struct("name"), "line_no").alias("_last"), F.min("line_no").alias("position")
    )
    return per_code.select(
        "code",
        F.concat(F.col("code"), F.lit(suffix)).alias("symbol"),
        F.col("_last.name").alias("name"),
        "position",
    )


LISTING_CSV_COLUMNS = {"SYMBOL": "symbol_code", "NAME OF COMPANY": "company_name", "SERIES": "series"}


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exchange's listing file in its CSV form: header names are trimmed of padding,
    the symbol and company columns are renamed to the listing table's names, and each
    line gets its position as ``line_no`` (file order, from 1)."""
    raw = spark.read.option("header", True).csv(path)
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    renamed = trimmed.select(*[F.col(f"`{c}`").alias(LISTING_CSV_COLUMNS.get(c, c)) for c in trimmed.columns])
    require_columns(renamed, ["symbol_code", "company_name"], "listing file")
    return renamed.withColumn("line_no", F.monotonically_increasing_id()).withColumn(
        "line_no", F.row_number().over(Window.orderBy("line_no")).cast("long")
    )


def read_listing_or_backup(spark: SparkSession, listing_path: str, backup: DataFrame) -> DataFrame:
    """The listing table if it can be read, else the whole backup (never a mix).

    The backup has the listing's columns (``line_no, symbol_code, company_name``). A
    readable but empty listing stays empty. A listing lacking the code or name column
    is an error, not a fallback.
    """
    try:
        listing = spark.read.parquet(listing_path)
        listing.limit(1).collect()
    except (PySparkException, Py4JJavaError):  # absent, truncated or not a table at all
        return backup
    return require_columns(listing, ["line_no", "symbol_code", "company_name"], "listing")


def list_symbols(universe: DataFrame, preview: int = 10) -> DataFrame:
    """Symbols with their sorted rank (code-point order) and listing rank.

    The universe is bounded by the listing file, so its global ranks use ordered windows
    over that one small table.
    """
    by_symbol = Window.orderBy("symbol")
    by_position = Window.orderBy("position", "symbol")
    return universe.select(
        "symbol",
        "name",
        F.row_number().over(by_symbol).alias("sort_rank"),
        F.row_number().over(by_position).alias("listing_rank"),
    ).withColumn("preview", F.col("listing_rank") <= preview)


def model_key(symbol: F.Column) -> F.Column:
    """File key of a symbol's model bundle: every '.' replaced by '_'."""
    return F.translate(symbol, ".", "_")


def symbol_from_key(key: F.Column) -> F.Column:
    """Inverse of ``model_key`` for exchange symbols: a final '_NS' becomes '.NS'."""
    return F.regexp_replace(key, "_NS$", ".NS")


def write_universe(universe: DataFrame, table_dir: str, csv_dir: str) -> None:
    """Store the universe for later jobs and export a CSV headed Symbol, YF Symbol, Company."""
    universe.write.mode("errorifexists").parquet(table_dir)
    (
        universe.orderBy("position")
        .select(F.col("code").alias("Symbol"), F.col("symbol").alias("YF Symbol"), F.col("name").alias("Company"))
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(csv_dir)
    )
