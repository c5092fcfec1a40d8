"""How the market, the users' portfolios and the stored predictions did day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandela.operators.ensemble import predict_direction
from kandela.operators.joins import checked_broadcast
from kandela.operators.labels import label_direction, label_significant_move
from kandela.operators.windows import following, previous
from kandela.plans.features import indicator_table
from kandela.plans.inputs import clean_bars, table

EXCHANGE_ZONE = "Asia/Kolkata"
#: Seconds after midnight UTC at which a session closes.
SESSION_CLOSE = 10 * 3600


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, how many symbols rise or fall, stand above their 200-bar average, or reach
    their highest or lowest price in 252 bars."""
    bars = indicator_table(clean_bars(spark, data_dir)).withColumn("_before", previous("close"))
    above = F.avg(F.when(F.col("SMA_200").isNotNull(), F.col("Price_SMA200").cast("double")))
    return bars.groupBy("date").agg(
        F.count("*").alias("symbols"),
        F.count_if(F.col("close") > F.col("_before")).alias("advancing"),
        F.count_if(F.col("close") < F.col("_before")).alias("declining"),
        (100 * above).alias("pct_above_200"),
        F.count_if(F.col("high") == F.col("High_52w")).alias("new_highs"),
        F.count_if(F.col("low") == F.col("Low_52w")).alias("new_lows"),
    )


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and profit of every portfolio on each trading day since its first lot.

    Trading days are numbered, so that a price holds for the range of days up to the next
    one. Lots of a portfolio, symbol and first day are summed before they are spread over
    the days that follow.
    """
    bars = clean_bars(spark, data_dir).select("symbol", "date", "close")
    # One row for each day of the calendar.
    days = bars.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date"))).checkpoint()
    last = F.lit(days.count())
    ends = F.coalesce(F.lead("day").over(Window.partitionBy("symbol").orderBy("day")) - 1, last)
    prices = bars.join(F.broadcast(days), "date").withColumn("until", ends).select("symbol", "close", F.explode(F.sequence("day", "until")).alias("day"))

    lots = table(spark, data_dir, "portfolio_lots")
    lots = lots.withColumn("added", F.from_utc_timestamp("added_at", EXCHANGE_ZONE).cast("date"))
    first_days = F.broadcast(lots.select("added").distinct()).join(F.broadcast(days), F.col("date") >= F.col("added")).groupBy("added").agg(F.min("day").alias("from"))
    held = lots.join(F.broadcast(first_days), "added").groupBy("portfolio_id", "symbol", "from").agg(
        F.count("*").alias("n"), F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("buy_price")).alias("cost")
    )
    held = held.select("portfolio_id", "symbol", "n", "qty", "cost", F.explode(F.sequence(F.col("from"), last)).alias("day"))
    curve = held.join(prices, ["symbol", "day"], "left").groupBy("portfolio_id", "day").agg(
        F.sum("n").alias("lots"),
        F.sum(F.when(F.col("close").isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
        F.sum("cost").alias("invested"),
        F.sum(F.coalesce(F.col("close") * F.col("qty"), F.lit(0.0))).alias("value"),
    )
    return curve.join(F.broadcast(days), "day").select(
        "portfolio_id", "date", "lots", "unpriced", "invested", "value", (F.col("value") - F.col("invested")).alias("pnl")
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call of every past training run against what the price did next."""
    runs = table(spark, data_dir, "result_store").dropDuplicates(["symbol", "run_id"])
    closed = F.to_date(F.timestamp_seconds(F.unix_timestamp("trained_at") - SESSION_CLOSE))
    call = predict_direction(F.col("p_up"), F.coalesce("threshold", F.lit(0.5)))
    runs = runs.select("symbol", "run_id", "profile", call.alias("prediction"), closed.alias("_closed"))

    bars = label_direction(label_significant_move(indicator_table(clean_bars(spark, data_dir))))
    steps = {f"_{name}{k}": following(name, k) for name in ("date", "close") for k in (1, 2)}
    bars = bars.withColumns(steps).select(F.col("symbol").alias("_of"), F.struct("date", "close", "target", "target_2d", *steps).alias("bar"))
    base = runs.select("symbol", "run_id", "_closed")
    base = bars.join(checked_broadcast(base)[0], (F.col("_of") == F.col("symbol")) & (F.col("bar.date") <= F.col("_closed")))
    base = base.groupBy("symbol", "run_id").agg(F.max_by("bar", "bar.date").alias("bar"))

    two_day = F.col("profile") == "two_day"
    later = F.when(two_day, F.col("bar._close2")).otherwise(F.col("bar._close1"))
    actual = F.when(two_day, F.col("bar.target_2d")).otherwise(F.col("bar.target"))
    out = runs.join(base, ["symbol", "run_id"], "left").select(
        "symbol", "run_id", "profile", "prediction", F.col("bar.date").alias("base_date"),
        F.when(two_day, F.col("bar._date2")).otherwise(F.col("bar._date1")).alias("outcome_date"),
        (F.try_divide(later, F.col("bar.close")) - 1).alias("move"), actual.cast("int").alias("actual"),
    )
    return out.withColumn("correct", (F.col("prediction") == "UP") == (F.col("actual") == 1))
