"""Declared schemas of the stored input tables.

Inputs are read with these schemas rather than inferred ones, so a missing or renamed
column fails the job before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAW_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("symbol_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("isin", T.StringType()),
        T.StructField("face_value", T.LongType()),
    ]
)

LOTS = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("portfolio_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("buy_price", T.DoubleType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

RESULT_STORE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("cv_accuracy", T.DoubleType()),
        T.StructField("val_accuracy", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("p_up", T.DoubleType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("rsi", T.DoubleType()),
        T.StructField("adx", T.DoubleType()),
        T.StructField("ensemble_models", T.ArrayType(T.StringType())),
        T.StructField("ensemble_weights", T.ArrayType(T.DoubleType())),
        T.StructField("elapsed_sec", T.DoubleType()),
        T.StructField("samples_train", T.IntegerType()),
        T.StructField("samples_val", T.IntegerType()),
        T.StructField("samples_test", T.IntegerType()),
    ]
)

MODEL_BUNDLES = T.StructType(
    [
        T.StructField("bundle_path", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("ensemble_models", T.ArrayType(T.StringType())),
        T.StructField("ensemble_weights", T.ArrayType(T.DoubleType())),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

COMPARE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TABLES = {
    "ticks": TICKS,
    "daily_bars": RAW_BARS,
    "index_bars": RAW_BARS,
    "exchange_listing": LISTING,
    "portfolio_lots": LOTS,
    "result_store": RESULT_STORE,
    "model_bundles": MODEL_BUNDLES,
    "compare_requests": COMPARE_REQUESTS,
}

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]

CLEAN_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

RESULTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("profile", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("cv_accuracy", T.DoubleType()),
        T.StructField("val_accuracy", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("ensemble_models", T.ArrayType(T.StringType())),
        T.StructField("ensemble_weights", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("prob_up", T.DoubleType()),
        T.StructField("p_up", T.DoubleType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("rsi", T.DoubleType()),
        T.StructField("macd", T.DoubleType()),
        T.StructField("sma_20", T.DoubleType()),
        T.StructField("sma_50", T.DoubleType()),
        T.StructField("sma_200", T.DoubleType()),
        T.StructField("bb_pos", T.DoubleType()),
        T.StructField("bb_squeeze", T.IntegerType()),
        T.StructField("vol_ratio", T.DoubleType()),
        T.StructField("atr_pct", T.DoubleType()),
        T.StructField("adx", T.DoubleType()),
        T.StructField("stoch_k", T.DoubleType()),
        T.StructField("willr", T.DoubleType()),
        T.StructField("cci", T.DoubleType()),
        T.StructField("ich_cloud_pos", T.IntegerType()),
        T.StructField("obv_slope", T.DoubleType()),
        T.StructField("feature_importance", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("elapsed_sec", T.DoubleType()),
        T.StructField("samples_train", T.IntegerType()),
        T.StructField("samples_val", T.IntegerType()),
        T.StructField("samples_test", T.IntegerType()),
    ]
)
