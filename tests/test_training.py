"""Properties of the training plans on the small tables."""

from __future__ import annotations

import numpy as np
import pytest
from kandela.operators.prep import  impute_median


def test_imputation_uses_train_median(spark):
    rows = spark.createDataFrame(
        [("S", 1, "train", 1.0), ("S", 2, "train", 3.0), ("S", 3, "train", None), ("S", 4, "test", None), ("S", 5, "test", float("inf"))],
        "symbol string, date int, split string, x double",
    )
    out = {r.date: r.x for r in impute_median(rows, ["x"]).collect()}
    assert out == {1: 1.0, 2: 3.0, 3: 2.0, 4: 2.0, 5: 0.0}
