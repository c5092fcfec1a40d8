"""Portfolio lots revalued as streamed quotes change.

Reads the quote stream's updates; each batch revalues only the lots of symbols whose
quote changed in it (a join of the changed quotes with the lots) and appends those
valuations. The current valuation of a lot is its latest appended one; lots whose symbol
never had a quote are valued with a NULL price, that is as a full loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.operators.serving import value_lots
from kandela.streaming.batch_sink import append_batch, read_batches
from kandela.streaming.latest_quote import QUOTE_UPDATES

VALUATIONS = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("buy_price", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("invested", T.DoubleType()),
        T.StructField("pnl", T.DoubleType()),
        T.StructField("pnl_pct", T.DoubleType()),
        T.StructField("advice", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def valuation_writer(lots: DataFrame, signals: DataFrame, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.groupBy("symbol").agg(
            F.max_by("price", F.struct("batch_id", "as_of")).alias("price")
        )
        touched = lots.join(changed.select("symbol"), "symbol", "left_semi")
        valued = value_lots(touched, changed, signals).withColumn("batch_id", F.lit(batch_id).cast("long"))
        append_batch(valued, out_dir, batch_id)

    return write


def start_portfolio(
    spark: SparkSession,
    quotes_dir: str,
    lots: DataFrame,
    signals: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    updates = spark.readStream.schema(QUOTE_UPDATES).option("recursiveFileLookup", "true").parquet(quotes_dir)
    writer = updates.writeStream.foreachBatch(valuation_writer(lots, signals, out_dir)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_valuations(spark: SparkSession, out_dir: str, lots: DataFrame, signals: DataFrame) -> DataFrame:
    """The current valuation of every lot."""
    valued = read_batches(spark, out_dir, VALUATIONS)
    cols = [c for c in VALUATIONS.fieldNames() if c != "batch_id"]
    latest = valued.groupBy("lot_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("v")).select("v.*")
    never = lots.join(latest.select("lot_id"), "lot_id", "left_anti")
    no_quote = spark.createDataFrame([], "symbol string, price double")
    return latest.unionByName(value_lots(never, no_quote, signals))
