"""Dashboard views over stored results, bars and prints.

Per-symbol tables (quotes, signals) are small next to lots and requests: they have one
row per symbol. Adaptive execution measures them after they are computed and broadcasts
them when they are below its threshold; past it the joins shuffle, and a hot symbol's
partition is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandela.operators.ensemble import confidence_band, margin_confidence, max_prob_confidence, predict_direction
from kandela.operators.joins import join_measured
from kandela.operators.ticks import session_columns

HOLD_CONFIDENCE = 60.0


def signal_from_probability(merged: DataFrame) -> DataFrame:
    """Direction call, confidence on the row's profile scale, and confidence band.

    ``full`` rows use the distance from the threshold (0-100); ``two_day`` rows use the
    larger class probability (50-100). A missing threshold means 0.5.
    """
    p = F.col("p_up")
    thr = F.coalesce(F.col("threshold"), F.lit(0.5))
    conf = F.when(F.col("profile") == "two_day", max_prob_confidence(p)).otherwise(margin_confidence(p, thr))
    conf = F.when(p.isNotNull(), F.round(conf, 2))
    out = merged.select(
        "symbol",
        "profile",
        predict_direction(p, thr).alias("prediction"),
        F.round(F.lit(100.0) * p, 2).alias("prob_up"),
        conf.alias("confidence"),
    )
    return out.withColumn("band", confidence_band(F.col("confidence")))


def quote_with_fallback(symbols: DataFrame, minute_quotes: DataFrame, daily_quotes: DataFrame) -> DataFrame:
    """Best quote per symbol: from minute bars, else from daily bars, else NULLs.

    ``minute_quotes`` and ``daily_quotes`` are ``latest_quote`` outputs. The newest two
    minute bars of a symbol always lie within its two latest trading dates, so taking
    them from all minute bars equals taking them from the recent window.
    """
    m = minute_quotes.select("symbol", F.col("price").alias("_mp"), F.col("delta").alias("_md"))
    d = daily_quotes.select("symbol", F.col("price").alias("_dp"), F.col("delta").alias("_dd"))
    joined = symbols.select("symbol").distinct().join(m, "symbol", "left").join(d, "symbol", "left")
    has_m, has_d = F.col("_mp").isNotNull(), F.col("_dp").isNotNull()
    return joined.select(
        "symbol",
        F.when(has_m, F.lit("minute")).when(has_d, F.lit("daily")).alias("source"),
        F.when(has_m, F.col("_mp")).otherwise(F.col("_dp")).alias("price"),
        F.when(has_m, F.col("_md")).otherwise(F.col("_dd")).alias("delta"),
    )


def advice(prediction: Column, confidence: Column, min_conf: float = HOLD_CONFIDENCE) -> Column:
    """'Hold' for an UP call with confidence strictly above ``min_conf``, else 'Sell'."""
    hold = (prediction == "UP") & (confidence > min_conf)
    return F.when(hold, F.lit("Hold")).otherwise(F.lit("Sell"))


def value_lots(lots: DataFrame, quotes: DataFrame, signals: DataFrame) -> DataFrame:
    """Value each lot at its symbol's quote, with P&L and hold-or-sell advice.

    A missing quote values the lot at 0; ``pnl_pct`` is 0 when nothing was invested.
    """
    q = quotes.select("symbol", "price")
    s = signals.select("symbol", "prediction", "confidence")
    df = join_measured(join_measured(lots, q, "symbol"), s, "symbol")
    value = F.coalesce(F.col("price"), F.lit(0.0)) * F.col("qty")
    invested = F.col("buy_price") * F.col("qty")
    df = df.withColumns({"value": value, "invested": invested})
    pnl = F.col("value") - F.col("invested")
    pnl_pct = F.when(F.col("invested") == 0, F.lit(0.0)).otherwise(pnl / F.col("invested") * 100.0)
    return df.select(
        "lot_id",
        "portfolio_id",
        "symbol",
        "qty",
        "buy_price",
        "price",
        "value",
        "invested",
        F.round(pnl, 2).alias("pnl"),
        F.round(pnl_pct, 2).alias("pnl_pct"),
        advice(F.col("prediction"), F.col("confidence")).alias("advice"),
    )


def two_decimals(c: Column) -> Column:
    return F.when(c.isNotNull(), F.format_string("%.2f", c))


COMPARE_METRICS = ["Price", "Prediction", "Confidence", "RSI", "ADX"]


def compare_symbols(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Five rows per request (Price, Prediction, Confidence, RSI, ADX) with columns a, b.

    ``facts``: one row per symbol with ``price, prediction, confidence, rsi, adx``.
    Numbers are written with two decimals; missing values stay NULL.
    """
    f = facts.select(
        "symbol",
        two_decimals(F.col("price")).alias("Price"),
        F.col("prediction").alias("Prediction"),
        two_decimals(F.col("confidence")).alias("Confidence"),
        two_decimals(F.col("rsi")).alias("RSI"),
        two_decimals(F.col("adx")).alias("ADX"),
    )
    side = f
    a = side.select(F.col("symbol").alias("symbol_a"), *[F.col(m).alias(f"a_{m}") for m in COMPARE_METRICS])
    b = side.select(F.col("symbol").alias("symbol_b"), *[F.col(m).alias(f"b_{m}") for m in COMPARE_METRICS])
    joined = join_measured(join_measured(requests.select("request_id", "symbol_a", "symbol_b"), a, "symbol_a"), b, "symbol_b")
    rows = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(f"a_{m}").alias("a"), F.col(f"b_{m}").alias("b")) for m in COMPARE_METRICS]
    )
    return joined.select("request_id", F.inline(rows))


def top_picks(signals: DataFrame, universe: DataFrame, k: int = 5) -> DataFrame:
    """The k universe symbols with the highest confidence in either direction.

    Missing confidence counts as 0; ties go to the smaller symbol. Spark takes the top k
    per partition before a single small merge; the rank window then runs on k rows.
    """
    ranked = signals.join(universe.select("symbol"), "symbol", "left_semi").select(
        "symbol", "prediction", F.coalesce(F.col("confidence"), F.lit(0.0)).alias("confidence")
    )
    top = ranked.orderBy(F.col("confidence").desc(), F.col("symbol")).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("confidence").desc(), F.col("symbol")))
    return top.select(rank.alias("rank"), "symbol", "prediction", "confidence")


def symbol_overview(universe: DataFrame, quotes: DataFrame, signals: DataFrame, as_of: str) -> DataFrame:
    """Header row per universe symbol: quote, stored call and the market state at ``as_of``
    (a UTC time written ``YYYY-MM-DD HH:MM:SS``)."""
    stamp = F.to_timestamp(F.lit(as_of))
    local_ts, is_open = session_columns(stamp)
    q = quotes.select("symbol", "price", F.col("delta").alias("change"))
    s = signals.select("symbol", "prediction", "confidence")
    df = universe.select("symbol", "name").join(q, "symbol", "left").join(s, "symbol", "left")
    return df.select(
        "symbol",
        "name",
        "price",
        "change",
        F.coalesce(F.col("confidence"), F.lit(0.0)).alias("confidence"),
        F.coalesce(F.col("prediction"), F.lit("N/A")).alias("prediction"),
        is_open.alias("market_open"),
        local_ts.alias("local_time"),
    )
