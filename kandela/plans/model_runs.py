"""Training runs that keep their models, and scoring of new bars with them.

A run stores all that is needed to score a raw bar later: feature order, each symbol's
medians and scaling, its logistic coefficients, the tree members, and its ensemble weights
and threshold. Members are fitted on one symbol's training rows each, so no batching of
symbols can change a result.

Features of a bar depend on that bar and earlier ones only. They are therefore computed
once, and a run "as of" a date takes the bars before it, without the label of each
symbol's last bar, whose next close wasn't known then.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.functions.numeric import flag
from kandela.operators import ensemble, models
from kandela.operators.joins import join_measured
from kandela.operators.labels import chrono_split, label_significant_move, split_sizes
from kandela.operators.prep import PREP_FEATURES
from kandela.operators.windows import by_symbol, following
from kandela.plans.dashboard import result_store, universe
from kandela.plans.features import FULL_FEATURES, indicator_table
from kandela.plans.indicator_jobs import CHART_BARS, CHART_COLUMNS, SNAPSHOT, chart_rows, snapshot_columns
from kandela.plans.inputs import clean_index, raw_bars
from kandela.plans.training import KEY, reject_reason, walk_forward_accuracy
from kandela.schemas import RESULTS
from kandela.session import checkpoint_dir, new_folder
from kandela.sources.bars import clean_daily_bars, min_history_gate
from kandela.sources.runs import StoredRun, current_run, unfinished_run
from kandela.sources.store import merge_result_store, write_store_rows
from kandela.sources.tables import path_exists

#: Members that every run fits. The two sampled boosters are optional.
MEMBERS = ("rf", "et", "gb", "lr")
TRAINED_TO = dt.date(2024, 11, 29)

SYMBOL_MODEL = "symbol string, medians array<double>, means array<double>, deviations array<double>, weights array<double>, beta array<double>"


def universe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily bars of the universe's symbols."""
    return join_measured(raw_bars(spark, data_dir), universe(spark, data_dir).select("symbol"), "symbol", "left_semi")


def bars_with_features(raw: DataFrame, index: DataFrame) -> DataFrame:
    """Every clean bar with its 87 features as the array ``x``, its label, the next bar's
    date and close, and the charted series."""
    df = label_significant_move(indicator_table(clean_daily_bars(raw), index, "full"))
    return df.select(
        *KEY, "volume", *CHART_COLUMNS, "target", following("date").alias("next_date"), following("close").alias("next_close"),
        F.array(*[F.col(name).cast("double") for name in FULL_FEATURES]).alias("x"),
    )


def known_before(bars: DataFrame, before: dt.date | None) -> DataFrame:
    """Bars dated before a day (all without one) as they were known then, with each
    symbol's last one marked in ``last_bar``."""
    if before is None:
        return bars.withColumn("last_bar", F.col("next_date").isNull())
    has_next = F.coalesce(F.col("next_date") < F.lit(before), F.lit(False))
    known = bars.where(F.col("date") < F.lit(before))
    return known.withColumns({"target": F.when(has_next, F.col("target")), "last_bar": ~has_next})


def fit_symbols(rows: DataFrame) -> DataFrame:
    """Per symbol, from its training rows: each feature's median, then mean and population
    deviation of the filled values, class weights and logistic coefficients.

    The rules are those of ``impute_median``, ``standardize`` and ``class_weights``. One
    group holds one symbol's daily history, which the calendar bounds. A symbol whose rows
    hold a single class has no row; one whose logistic fit fails has no coefficients.
    """

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", kind="stable")  # sums depend on the order in their last digits
        x, target = np.vstack(rows["x"]).astype(float), rows["target"].to_numpy(float)
        if len(np.unique(target)) < 2:
            return pd.DataFrame({"symbol": []}).reindex(columns=["symbol", "medians", "means", "deviations", "weights", "beta"])
        medians = np.array([np.median(column[~np.isnan(column)]) if not np.isnan(column).all() else 0.0 for column in x.T])
        x = np.where(np.isnan(x), medians, np.where(np.isinf(x), 0.0, x))
        means, deviations = x.mean(0), x.std(0)
        deviations[deviations == 0] = 1.0
        weights = len(target) / (2 * np.bincount(target.astype(int), minlength=2))
        try:
            beta = models.NumpyLogistic().fit((x - means) / deviations, target, weights[target.astype(int)]).beta_.tolist()
        except np.linalg.LinAlgError:
            beta = None
        found = [rows["symbol"].iloc[0], medians.tolist(), means.tolist(), deviations.tolist(), weights.tolist(), beta]
        return pd.DataFrame([found], columns=["symbol", "medians", "means", "deviations", "weights", "beta"])

    train = rows.where("split = 'train'").select(*KEY, "target", "x")
    return train.groupBy("symbol").applyInPandas(fit, SYMBOL_MODEL)


def prepare_rows(rows: DataFrame, symbol_models: DataFrame) -> DataFrame:
    """Add filled and scaled ``features`` to the rows of fitted symbols, with ``beta`` and
    ``weights`` of the symbol."""
    df = join_measured(rows, symbol_models, "symbol", "inner")
    filled = F.zip_with("x", "medians", lambda x, median: F.when(x.isNull() | F.isnan(x), median).when(F.abs(x) == float("inf"), 0.0).otherwise(x))
    centred = F.zip_with(filled, "means", lambda x, mean: x - mean)
    scaled = F.zip_with(centred, "deviations", lambda x, deviation: x / deviation)
    return df.withColumn("features", scaled).withColumn("p_lr", _logistic(scaled, F.col("beta"))).drop("x", "medians", "means", "deviations")


def _logistic(scaled: F.Column, beta: F.Column) -> F.Column:
    products = F.zip_with(scaled, F.slice(beta, 1, len(FULL_FEATURES)), lambda x, b: x * b)
    z = F.aggregate(products, F.element_at(beta, -1), lambda total, product: total + product)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_run(run: StoredRun, bars: DataFrame, gate: DataFrame, before: dt.date | None = None, presets: dict | None = None, members: tuple = MEMBERS) -> None:
    """Fit and store all models of a run from stored ``bars`` known before a date.

    ``gate`` names the symbols with enough history. ``presets`` changes members' settings.
    """
    eligible = join_measured(known_before(bars, before), gate.where("kept").select("symbol"), "symbol", "left_semi")
    rows = run.table("rows", lambda: chrono_split(eligible, "last_bar").select(*KEY, "target", "split", "x"))
    symbols = run.table("symbols", lambda: fit_symbols(rows))
    if symbols.isEmpty():
        run.table("ensemble", lambda: run.spark.createDataFrame([], "symbol string, members array<string>, weights array<double>, threshold double, val_accuracy double"))
        return
    run.table("features", lambda: run.spark.createDataFrame(list(enumerate(FULL_FEATURES)), "position int, feature string"))

    presets = presets or {}
    settings = {name: make(**presets.get(name, {})) for name, make in models.TREE_MEMBERS.items() if name in members}
    run.table("trees", lambda: models.fit_members(prepare_rows(rows.where("split = 'train'"), symbols), settings))
    run.table("members", lambda: run.spark.createDataFrame([(name,) for name in members], "name string"))
    scored = run.table("scores", lambda: member_scores(run, rows.where("split <> 'train'")))
    tuned = ensemble.tune_ensemble(scored).select("symbol", "weights", F.round("threshold", 2).alias("threshold"), "val_accuracy")
    names = scored.where("split = 'latest'").select("symbol", "members")
    run.table("ensemble", lambda: tuned.join(names, "symbol").select("symbol", "members", "weights", "threshold", "val_accuracy"))


def member_scores(run: StoredRun, rows: DataFrame) -> DataFrame:
    """Add ``members`` and their up-probabilities ``probs`` to rows with features ``x``,
    from the run's stored models. Symbols without a stored model are left out."""
    df = prepare_rows(rows, run.table("symbols"))
    fitted = {row.name for row in run.table("members").collect()}
    names = [name for name in models.MEMBER_ORDER if name in fitted]
    df = models.score_all(run.table("trees"), df, [name for name in names if name != "lr"])
    scores = F.filter(F.array(*[F.struct(F.lit(name).alias("name"), F.col(f"p_{name}").alias("p")) for name in names]), lambda score: score.p.isNotNull())
    df = df.withColumn("_scores", scores)
    added = [F.col("_scores.name").alias("members"), F.col("_scores.p").alias("probs")]
    return df.select(*[name for name in rows.columns if name != "x"], *added)


def score_bars(run: StoredRun, bars: DataFrame) -> DataFrame:
    """``p_up`` and ``threshold`` of every bar with features ``x`` whose symbol the run
    trained, by its stored models; nothing is fitted."""
    if run.table("ensemble").isEmpty():
        return bars.drop("x").where("false").withColumns({"p_up": F.lit(None).cast("double"), "threshold": F.lit(None).cast("double")})
    scored = join_measured(member_scores(run, bars), run.table("ensemble").select("symbol", "weights", "threshold"), "symbol", "inner")
    return scored.withColumn("p_up", ensemble.blend(F.col("probs"), F.col("weights"))).drop("members", "probs", "weights")


# Training runs -------------------------------------------------------------------------------


def retrain(spark: SparkSession, data_dir: str, store_dir: str, run_id: str | None = None, presets: dict | None = None, members: tuple = MEMBERS) -> StoredRun:
    """Train every universe symbol afresh and make the run current: its ``results``,
    models, ``charts`` and ``rejects`` replace all that the store served before.

    An interrupted run goes on where it stopped when repeated with its ``run_id``; until
    it is complete, the store keeps serving the earlier one.
    """
    run = StoredRun(spark, store_dir, run_id)
    _train(run, data_dir, universe(spark, data_dir).select("symbol"), presets, members)
    run.publish()
    return run


def train_pending(spark: SparkSession, data_dir: str, store_dir: str, presets: dict | None = None, members: tuple = MEMBERS) -> StoredRun:
    """Train the universe's symbols that have no result yet, neither in the stored tables
    nor in ``store_dir``, and append their results.

    If the last run was interrupted, it goes on where it stopped. Symbols that couldn't be
    trained are in its ``rejects`` and are tried again by the next run. Each run keeps the
    models and charts of the symbols that it trained.
    """
    run = unfinished_run(spark, store_dir)
    done = result_store(spark, data_dir).select("symbol")
    if path_exists(spark, _results_dir(store_dir)):
        done = done.union(spark.read.parquet(_results_dir(store_dir)).select("symbol"))
    wanted = run.table("wanted", lambda: universe(spark, data_dir).select("symbol").join(done, "symbol", "left_anti"))
    _train(run, data_dir, wanted, presets, members)
    # Readers take one row per symbol, so appending again after an interruption is harmless.
    write_store_rows(run.table("results"), _results_dir(store_dir))
    run.publish()
    return run


def stored_results(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest result of every symbol that ``train_pending`` trained."""
    return merge_result_store(spark.read.parquet(_results_dir(store_dir)))


def _results_dir(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/results"


def _train(run: StoredRun, data_dir: str, symbols: DataFrame, presets: dict | None, members: tuple) -> None:
    """Write all parts of a run over the given symbols."""
    spark = run.spark
    checkpoint_dir(spark)
    raw = join_measured(raw_bars(spark, data_dir), symbols, "symbol", "left_semi")
    bars = run.table("bars", lambda: bars_with_features(raw, clean_index(spark, data_dir)))
    gate = run.table("gate", lambda: min_history_gate(raw))
    fit_run(run, bars, gate, None, presets, members)
    trained = run.table("ensemble").select("symbol")
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("date"))
    aged = join_measured(bars.drop("x"), trained, "symbol", "left_semi").withColumn("age", F.row_number().over(newest_first))
    run.table("charts", lambda: chart_rows(aged.where(F.col("age") <= CHART_BARS)))
    run.table("rejects", lambda: _rejects(symbols, gate, bars, trained))
    run.table("results", lambda: _results(run, bars, presets))


def _results(run: StoredRun, bars: DataFrame, presets: dict | None) -> DataFrame:
    """One row per trained symbol: accuracies, ensemble, call, latest indicators, feature
    importance and split sizes. ``elapsed_sec`` is the run's time per trained symbol."""
    schema = T.StructType([*RESULTS.fields, T.StructField("run_id", T.LongType())])
    tuned = run.table("ensemble")
    n_trained = tuned.count()
    if not n_trained:
        return run.spark.createDataFrame([], schema)
    p, threshold = F.col("p_up"), F.col("threshold")
    scored = run.table("scores").join(tuned.drop("members"), "symbol").withColumn("p_up", ensemble.blend(F.col("probs"), F.col("weights")))
    correct = flag((p > threshold).cast("int") == F.col("target"))
    tested = scored.groupBy("symbol").agg(
        F.round(100 * F.avg(F.when(F.col("split") == "test", correct)), 2).alias("accuracy"),
        F.max(F.when(F.col("split") == "latest", p)).alias("p_up"),
    )
    rows = run.table("rows").join(tuned.select("symbol"), "symbol", "left_semi")
    sizes = rows.groupBy("symbol").agg(*[F.count_if(F.col("split") == split).alias(f"samples_{split}") for split in ("train", "val", "test")])
    checked = walk_forward_accuracy(rows.select(*KEY, "target", "split", *_features(PREP_FEATURES)), PREP_FEATURES, forest=(presets or {}).get("cv"))
    shown = [source for _, source, _ in SNAPSHOT if source != "close"]
    last = bars.where("next_date is null").select("symbol", "close", *_features(shown)).select("symbol", *snapshot_columns())
    df = tuned.join(tested, "symbol").join(sizes, "symbol").join(checked, "symbol", "left").join(last, "symbol", "left")
    forest = "rf" if "rf" in {row.name for row in run.table("members").collect()} else "et"
    df = df.join(models.importances(run.table("trees").where(F.col("member") == forest), FULL_FEATURES), "symbol", "left")
    df = df.withColumns({
        "cv_accuracy": F.round("cv_accuracy", 2), "val_accuracy": F.round("val_accuracy", 2), "profile": F.lit("full"), "prob_up": F.round(100 * p, 2),
        "prediction": ensemble.predict_direction(p, threshold), "confidence": F.round(ensemble.margin_confidence(p, threshold), 2),
        "ensemble_models": F.col("members"), "ensemble_weights": F.transform("weights", lambda weight: F.round(weight, 2)),
        "trained_at": F.current_timestamp(), "elapsed_sec": F.lit(run.seconds() / n_trained), "run_id": F.unix_seconds(F.current_timestamp()),
    })
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema.fields])


def _features(names: list[str]) -> list[F.Column]:
    """Features by name from the array ``x``."""
    return [F.get("x", F.lit(FULL_FEATURES.index(name))).alias(name) for name in names]


def _rejects(symbols: DataFrame, gate: DataFrame, bars: DataFrame, trained: DataFrame) -> DataFrame:
    """Symbols that weren't trained, each with the first gate that it failed."""
    left = symbols.select("symbol").join(trained, "symbol", "left_anti")
    df = left.join(gate, "symbol", "left").join(split_sizes(bars), "symbol", "left")
    return df.select("symbol", F.coalesce(reject_reason(), F.lit("classes")).alias("reason"))


def retrain_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every universe symbol into a new store and return the results that it serves."""
    store_dir = new_folder(spark, "models")
    retrain(spark, data_dir, store_dir)
    return current_run(spark, store_dir).table("results").select(
        "symbol", "accuracy", "cv_accuracy", "val_accuracy", "threshold", "p_up", "prediction", "confidence", "current_price", "rsi", "adx",
        "ensemble_models", "ensemble_weights", "samples_train", "samples_val", "samples_test",
    )


def train_full_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train every symbol without a stored result, with results, models, charts and rejects
    stored in a new folder; returns the stored results."""
    store_dir = new_folder(spark, "models")
    train_pending(spark, data_dir, store_dir)
    return stored_results(spark, store_dir)


def resume_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pending symbols, then run again as after a restart: trained symbols are
    left alone and failed ones tried once more. Returns the stored results."""
    store_dir = new_folder(spark, "models")
    for _ in range(2):
        train_pending(spark, data_dir, store_dir)
    return stored_results(spark, store_dir)


# Daily scoring -------------------------------------------------------------------------------


def train_as_of(spark: SparkSession, data_dir: str, store_dir: str, trained_to: dt.date, presets: dict | None = None) -> StoredRun:
    """Train on bars up to a date, as if no later one existed, and make the run current."""
    checkpoint_dir(spark)
    run = StoredRun(spark, store_dir)
    after = trained_to + dt.timedelta(days=1)
    raw = universe_bars(spark, data_dir).where(F.col("date") < F.lit(after))
    index = clean_index(spark, data_dir).where(F.col("date") < F.lit(after))
    fit_run(run, run.table("bars", lambda: bars_with_features(raw, index)), run.table("gate", lambda: min_history_gate(raw)), None, presets)
    run.publish()
    return run


def score_days(spark: SparkSession, data_dir: str, store_dir: str, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Score the bars from ``first`` to ``last`` with the current run and store the scores,
    replacing those of the same symbol and date. Returns the new scores."""
    run = current_run(spark, store_dir)
    raw, index = universe_bars(spark, data_dir), clean_index(spark, data_dir)
    if last is not None:
        raw, index = raw.where(F.col("date") <= F.lit(last)), index.where(F.col("date") <= F.lit(last))
    bars = bars_with_features(raw, index).where(F.col("date") >= F.lit(first)).select(*KEY, "close", "x")
    p, threshold = F.col("p_up"), F.col("threshold")
    scores = score_bars(run, bars).select(
        *KEY, "close", "p_up", "threshold", ensemble.predict_direction(p, threshold).alias("prediction"),
        F.round(ensemble.margin_confidence(p, threshold), 2).alias("confidence"),
    )
    folder = f"{store_dir.rstrip('/')}/daily_scores"
    earlier = spark.read.parquet(folder).agg(F.max("batch")).first()[0] if path_exists(spark, folder) else None
    batch = (earlier or 0) + 1
    scores.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(folder)
    return spark.read.parquet(folder).where(F.col("batch") == batch).drop("batch")


def daily_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored score of every symbol and date: the one that was written last."""
    stored = spark.read.parquet(f"{store_dir.rstrip('/')}/daily_scores")
    row = F.struct(*[name for name in stored.columns if name not in ("symbol", "date", "batch")])
    return stored.groupBy("symbol", "date").agg(F.max_by(row, "batch").alias("row")).select("symbol", "date", "row.*")


def score_new_bars(spark: SparkSession, data_dir: str, trained_to: dt.date = TRAINED_TO, presets: dict | None = None) -> DataFrame:
    """Store models trained up to a date, then load them and score every later bar."""
    store_dir = new_folder(spark, "models")
    train_as_of(spark, data_dir, store_dir, trained_to, presets)
    score_days(spark, data_dir, store_dir, trained_to + dt.timedelta(days=1))
    return daily_scores(spark, store_dir)


# Backtests -----------------------------------------------------------------------------------


def walk_forward_backtest(spark: SparkSession, data_dir: str, first_year: int = 2021, presets: dict | None = None) -> DataFrame:
    """What following the calls would have earned, with models refitted before every year.

    Every clean bar of a trained symbol has a row: its call from the models that only knew
    earlier years, the return to the next bar, and the product of all returns so far when
    following the calls and when simply holding the stock.
    """
    store_dir = new_folder(spark, "backtest")
    raw = universe_bars(spark, data_dir)
    bars = StoredRun(spark, store_dir, "bars").table("bars", lambda: bars_with_features(raw, clean_index(spark, data_dir)))
    last = bars.agg(F.max("date")).first()[0]
    years = range(first_year, last.year + 1 if last else first_year)

    def scored(year: int) -> DataFrame:
        start = dt.date(year, 1, 1)
        run = StoredRun(spark, store_dir, f"before-{year}")
        gate = run.table("gate", lambda: min_history_gate(raw.where(F.col("date") < F.lit(start))))
        fit_run(run, bars, gate, start, presets)
        of_year = bars.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(dt.date(year + 1, 1, 1))))
        return run.table("year", lambda: score_bars(run, of_year.select(*KEY, "close", "next_close", "x")))

    with ThreadPoolExecutor(max(len(years), 1)) as pool:
        parts = list(pool.map(scored, years))
    if not parts:
        return spark.createDataFrame([], "symbol string, date date, p_up double, threshold double, position int, next_return double, equity double, hold_equity double")
    calls = parts[0]
    for part in parts[1:]:
        calls = calls.unionByName(part)
    return with_equity(calls.withColumn("position", flag(F.col("p_up") > F.col("threshold"))))


def with_equity(calls: DataFrame) -> DataFrame:
    """Returns to the next bar and their running products per symbol, with and without the
    positions taken. A missing return counts as none."""
    move = F.when(F.col("close") != 0, F.col("next_close") / F.col("close") - 1)
    df = calls.withColumn("next_return", move)
    so_far = by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    known = F.coalesce("next_return", F.lit(0.0))
    return df.select(
        *KEY, "p_up", "threshold", "position", "next_return",
        F.product(1 + F.col("position") * known).over(so_far).alias("equity"), F.product(1 + known).over(so_far).alias("hold_equity"),
    )


def top_picks_backtest(spark: SparkSession, data_dir: str, first_year: int = 2021, most: int = 5, presets: dict | None = None) -> DataFrame:
    """Per day, the most confident up calls of the yearly refitted models, what buying them
    in equal parts returned by the next bar, and the same for all stocks."""
    return daily_picks(walk_forward_backtest(spark, data_dir, first_year, presets), most)


def daily_picks(calls: DataFrame, most: int = 5) -> DataFrame:
    """The best ``most`` up calls of every date by confidence, then symbol, and the products
    of the daily returns of those picks and of all symbols. A missing return counts as 0."""
    p, threshold = F.col("p_up"), F.col("threshold")
    up = p > threshold
    known = calls.withColumns({"move": F.coalesce("next_return", F.lit(0.0)), "confidence": F.when(up, F.round(ensemble.margin_confidence(p, threshold), 2))})
    best = Window.partitionBy("date").orderBy(F.desc_nulls_last("confidence"), "symbol")
    ranked = known.withColumn("place", F.row_number().over(best))
    picked = (F.col("place") <= most) & F.col("confidence").isNotNull()
    by_date = ranked.groupBy("date").agg(
        F.count("*").alias("symbols"),
        F.transform(F.array_sort(F.collect_list(F.when(picked, F.struct("place", "symbol")))), lambda pick: pick.symbol).alias("picks"),
        F.coalesce(F.avg(F.when(picked, F.col("move"))), F.lit(0.0)).alias("pick_return"),
        F.avg("move").alias("market_return"),
    )
    # One row per trading day: the calendar bounds this single ordered window.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return by_date.withColumns({
        "equity": F.product(1 + F.col("pick_return")).over(so_far), "market_equity": F.product(1 + F.col("market_return")).over(so_far),
    })
