"""A learned quality score for documents.

Boosted trees over ``text_stats`` separate good prose from junk. They are fitted on a
bounded sample of labelled documents and then score every document where it lies, so
scoring moves no text between machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.llm.boosted_trees import BoostedTrees, fit
from kandela.llm.text_stats import NAMES, describe

#: Labelled documents that the fit uses at most; it takes those with the lowest hash of
#: their id. The driver holds about 30 numbers for each.
SAMPLE_ROWS = 20_000
#: A document is predicted good from this score on.
ACCEPT_FROM = 0.3


def is_held_out(doc_id: Column) -> Column:
    """One document in five never contributes its label to the fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _statistics(texts: Iterable[bytes | None]) -> np.ndarray:
    return np.array([describe(text) for text in texts], np.float64).reshape(-1, len(NAMES))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Rows with a null in either are
    left out. Without any usable label every score is 0.5.
    """
    doc_id = F.col("doc_id")
    sample = (
        labels.where(doc_id.isNotNull() & F.col("quality").isNotNull() & ~is_held_out(doc_id))
        .select("doc_id", F.col("quality").cast("double").alias("target"))
        .orderBy(F.xxhash64(doc_id), doc_id)
        .limit(sample_rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _statistics(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("target"), pa.array(rows.tolist(), pa.list_(pa.float64()))],
                ["doc_id", "target", "stats"],
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = (
        texts.join(F.broadcast(sample), "doc_id")  # at most sample_rows rows
        .select("doc_id", "target", "text")
        .mapInArrow(measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, target double, stats array<double>")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("target", "ascending")])
    )
    stats = np.array(rows["stats"].to_pylist(), np.float64).reshape(-1, len(NAMES))
    return fit(stats, rows["target"].to_numpy())


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """The model's score of a text, from 0 to 1; higher is better. Null and empty texts
    are scored like any other, as texts without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_statistics(texts)))

    return score(text.cast("binary"))
