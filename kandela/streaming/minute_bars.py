"""One-minute bars from the trade feed read as a stream.

Rules: of the rows sharing a ``tick_id`` only the one received first counts; a print with
a NULL price is ignored; a print is late when it is received more than ``lateness`` after
the end of its UTC minute.

Each micro-batch keeps the first-received row per ``tick_id`` within the batch, drops
ids already counted in earlier batches, however long ago (a log of counted ids, stored by
ranges of ids, of which a batch reads only those it contains), and appends *partial* bars
per (symbol, minute) for that batch, those of late prints apart. A minute whose prints
span several batches has several partial rows; ``combine_partials`` merges them into final
bars. The lateness rule depends only on each print, so no window waits on a watermark and
the last minutes of the feed are complete as soon as it is read.

Published bars leave late prints out. Corrected bars add them, and corrections tell which
published bars that changed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.operators.ticks import utc_date, utc_minute
from kandela.schemas import TICKS
from kandela.sources.tables import path_exists
from kandela.streaming.batch_sink import append_batch, read_batches

LATENESS = dt.timedelta(minutes=10)
# Ids in one range of the log. Ids grow with time, so a batch touches few ranges.
IDS_PER_RANGE = 10_000_000
# Ids that stay together in a shuffle: few, so that the blocks spread evenly over tasks.
IDS_PER_BLOCK = 1_000

PARTIAL_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("minute_start", T.TimestampType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("first_key", T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("tick_id", T.LongType())])),
        T.StructField("open", T.DoubleType()),
        T.StructField("last_key", T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("tick_id", T.LongType())])),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("n_ticks", T.LongType()),
    ]
)

SEEN_IDS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("id_range", T.LongType()),
    ]
)


def partial_bars(prints: DataFrame) -> DataFrame:
    """Per (symbol, minute), late prints apart: when the last print was received, first and
    last price with their ordering keys, extremes, volume and count."""
    # Ordered by trade time, then id, which is unique: the price never decides.
    in_order = F.struct("ts", "tick_id", "price")
    bars = prints.groupBy("symbol", "minute_start", "late").agg(
        F.max("received_at").alias("received_at"),
        F.min(in_order).alias("first"),
        F.max(in_order).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_ticks"),
    )
    keys = {
        "first_key": F.struct("first.ts", "first.tick_id"),
        "open": F.col("first.price"),
        "last_key": F.struct("last.ts", "last.tick_id"),
        "close": F.col("last.price"),
    }
    return bars.withColumns(keys).select(*PARTIAL_BARS.names)


def _bar_columns() -> list[F.Column]:
    return [
        F.min_by("open", "first_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_key").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("n_ticks").alias("n_ticks"),
    ]


def combine_partials(partials: DataFrame) -> DataFrame:
    """Final minute bars from partial bars of any number of batches."""
    return partials.groupBy("symbol", "minute_start").agg(*_bar_columns())


def corrected_minutes(partials: DataFrame) -> DataFrame:
    """Every minute's bar with late prints, by UTC date, and the close and volume published
    before (NULL if there was no bar), how many prints came late and when the last one did.

    Rows are shuffled by date and symbol as they are: a minute has few partial bars, and
    the stored table needs them that way."""
    published = ~F.col("late")
    dated = partials.withColumn("date", utc_date(F.col("minute_start"))).repartition("date", "symbol")
    return dated.groupBy("date", "symbol", "minute_start").agg(
        *_bar_columns(),
        F.max_by(F.when(published, F.col("close")), F.when(published, F.col("last_key"))).alias("old_close"),
        F.sum(F.when(published, F.col("volume"))).alias("old_volume"),
        F.sum(F.when(F.col("late"), F.col("n_ticks"))).alias("late_prints"),
        F.max(F.when(F.col("late"), F.col("received_at"))).alias("corrected_at"),
    )


def corrections(partials: DataFrame) -> DataFrame:
    """Minutes with late prints: the corrected bar and what was published before."""
    return corrected_minutes(partials).filter(F.col("late_prints") > 0).drop("date", "n_ticks")


def id_range() -> F.Column:
    return F.floor(F.col("tick_id") / IDS_PER_RANGE).alias("id_range")


def seen_ids(batch: DataFrame, seen_dir: str) -> DataFrame:
    """The log of counted ids, of only the ranges that the batch touches."""
    spark = batch.sparkSession
    seen = read_batches(spark, seen_dir, SEEN_IDS)
    if not path_exists(spark, seen_dir):
        return seen
    ranges = [row.id_range for row in batch.select(id_range()).distinct().collect()]
    return seen.filter(F.col("id_range").isin(ranges))


def new_prints(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The row received first of every id that is not in the log (a NULL id never is).

    Batch and log are grouped together, so one shuffle finds both the copies within the
    batch and the ids counted earlier. It keeps blocks of neighbouring ids in one task:
    they were mostly traded in the same minutes, whose bars that task can then sum up
    before they are shuffled."""
    payload = F.struct("symbol", "ts", "price", "volume", "received_at")
    logged = seen.filter(F.col("tick_id").isNotNull()).select("tick_id", F.lit(True).alias("logged"))
    rows = batch.unionByName(logged, allowMissingColumns=True)
    blocks = rows.withColumn("id_block", F.floor(F.col("tick_id") / IDS_PER_BLOCK)).repartition("id_block")
    ids = blocks.groupBy("id_block", "tick_id").agg(
        F.min_by(payload, "received_at").alias("_p"), F.max("logged").alias("logged")
    )
    return ids.filter(F.col("logged").isNull()).select("tick_id", "_p.*")


def counted_prints(new: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """The priced prints among new ones, each marked as late or not."""
    minute = utc_minute(F.col("ts"))
    deadline = F.timestamp_micros(
        F.unix_micros(minute) + F.lit(int((dt.timedelta(minutes=1) + lateness).total_seconds() * 1_000_000))
    )
    return new.filter(F.col("price").isNotNull()).withColumns({"minute_start": minute, "late": F.col("received_at") > deadline})


def minute_bar_writer(out_dir: str, lateness: dt.timedelta = LATENESS):
    """The ``foreachBatch`` function: appends partial bars and the counted-id log."""
    bars_dir, seen_dir = os.path.join(out_dir, "bars"), os.path.join(out_dir, "seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_prints(batch, seen_ids(batch, seen_dir)).persist()
        # Bars first: a replay after a failure between the two writes recomputes the same
        # bars (still absent from the id log) and skips them, then records the ids.
        append_batch(partial_bars(counted_prints(new, lateness)), bars_dir, batch_id)
        append_batch(new.select("tick_id", id_range()), seen_dir, batch_id, partition_by="id_range")
        new.unpersist()

    return write


def start_minute_bars(
    spark: SparkSession,
    ticks_dir: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over the tick files of a folder (optionally only names matching
    ``file_glob``), read with the declared schema."""
    reader = spark.readStream.schema(TICKS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(ticks_dir)
    writer = stream.writeStream.foreachBatch(minute_bar_writer(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_partials(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "bars"), PARTIAL_BARS)


def read_minute_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bars as published, without late prints."""
    return combine_partials(read_partials(spark, out_dir).filter(~F.col("late")))


def write_corrected_bars(spark: SparkSession, out_dir: str, table_dir: str, changes_dir: str | None = None) -> None:
    """Store all minute bars, late prints included, in one folder for each UTC date, so
    that a reader of recent bars opens only their files. With ``changes_dir``, store the
    corrections there too."""
    partials = read_partials(spark, out_dir)
    minutes = corrected_minutes(partials)
    if changes_dir:
        minutes = minutes.persist()
    bars = minutes.drop("old_close", "old_volume", "late_prints", "corrected_at")
    bars.write.mode("errorifexists").partitionBy("date").parquet(table_dir)
    if changes_dir:
        # The same minutes of the same partial bars: Spark takes them from the cache.
        corrections(partials).write.mode("errorifexists").parquet(changes_dir)
        minutes.unpersist()
