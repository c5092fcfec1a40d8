"""Latest quote per symbol, kept current as minute bars arrive.

Reads the minute-bar stream's partial bars as a file stream. State per symbol is the
two newest minutes by event time with each minute's closing print so far, so arrival
order does not matter and state is bounded by the number of symbols. Output is in update
mode: every batch emits the current quote of each symbol it touched.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from kandela.streaming.batch_sink import append_batch, read_batches
from kandela.streaming.minute_bars import PARTIAL_BARS

QUOTE_UPDATES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

QUOTE_OUTPUT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
    ]
)

# Newest minute (1) and the one before it (2): start, closing print key, close.
QUOTE_STATE = T.StructType(
    [
        T.StructField(f"{name}{i}", kind)
        for i in (1, 2)
        for name, kind in (("m", T.TimestampType()), ("kt", T.TimestampType()), ("ki", T.LongType()), ("c", T.DoubleType()))
    ]
)


def update_quote(key, batches, state):
    """Fold new partial bars into the two newest minutes and emit the symbol's quote."""
    entries = {}
    if state.exists:
        m1, kt1, ki1, c1, m2, kt2, ki2, c2 = state.get
        for m, kt, ki, c in ((m1, kt1, ki1, c1), (m2, kt2, ki2, c2)):
            if m is not None:
                entries[pd.Timestamp(m)] = (pd.Timestamp(kt), int(ki), float(c))
    for pdf in batches:
        for m, kt, ki, c in zip(pdf["minute_start"], pdf["last_ts"], pdf["last_tick"], pdf["close"]):
            m, kt = pd.Timestamp(m), pd.Timestamp(kt)
            old = entries.get(m)
            if old is None or (kt, int(ki)) > (old[0], old[1]):
                entries[m] = (kt, int(ki), float(c))
    newest = sorted(entries, reverse=True)[:2]
    if not newest:
        return
    kept = [(m, *entries[m]) for m in newest]
    padded = kept + [(None, None, None, None)] * (2 - len(kept))
    state.update(tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for row in padded for v in row))
    last = kept[0]
    delta = last[3] - kept[1][3] if len(kept) > 1 else 0.0
    yield pd.DataFrame(
        {"symbol": [key[0]], "as_of": [last[0]], "price": [round(last[3], 2)], "delta": [round(delta, 2)]}
    )


def quote_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), out_dir, batch_id)

    return write


def start_latest_quote(
    spark: SparkSession, bars_dir: str, out_dir: str, checkpoint: str, trigger: dict | None = None
):
    """Start the quote stream over the minute-bar stream's output folder."""
    partials = (
        spark.readStream.schema(PARTIAL_BARS)
        .option("recursiveFileLookup", "true")
        .parquet(os.path.join(bars_dir, "bars"))
        .filter(~F.col("late"))
        .select("symbol", "minute_start", F.col("last_key.ts").alias("last_ts"), F.col("last_key.tick_id").alias("last_tick"), "close")
    )
    quotes = partials.groupBy("symbol").applyInPandasWithState(
        update_quote, QUOTE_OUTPUT, QUOTE_STATE, "update", GroupStateTimeout.NoTimeout
    )
    writer = quotes.writeStream.outputMode("update").foreachBatch(quote_writer(out_dir)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_latest_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest emitted quote per symbol."""
    updates = read_batches(spark, out_dir, QUOTE_UPDATES)
    latest = updates.groupBy("symbol").agg(F.max_by(F.struct("as_of", "price", "delta"), F.struct("batch_id", "as_of")).alias("q"))
    return latest.select("symbol", "q.as_of", "q.price", "q.delta")
