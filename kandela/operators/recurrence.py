"""Exponential smoothing (EMA and Wilder) per symbol, without a sequential loop.

A smoothed series is ``y = alpha*x + (1-alpha)*y_prev``, seeded on the row where the
n-th present input appears with the mean of those n values; a missing input carries
``y`` forward unchanged. The recurrence is linear, so with ``w = 1-alpha`` and ``e`` the
number of present inputs since the seed,

    y(row) = sum over present rows j up to row of c_j * w**(e(row) - e(j)),

where ``c`` is the seed on the seed row and ``alpha*x`` after it. That is a running sum,
which Spark computes with cumulative window frames. ``w**-e`` would overflow on long
series, so rows are cut into chunks of R consecutive rows, where R keeps ``w**-R``
finite. Inside a chunk the sum is rescaled to the chunk's first exponent. Each earlier
chunk adds its value at its last row, decayed to the current row; those chunk totals
are gathered with a cumulative ``collect_list`` that holds one entry per finished chunk.

Everything stays in the JVM: four window layers partitioned by symbol (two of them also
by chunk, which the symbol partitioning already satisfies), so no extra shuffle. Every
earlier chunk is carried, so the result equals the sequential recurrence up to
floating-point rounding, for histories of any length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.operators.windows import over, quote, rows_frame


@dataclass(frozen=True)
class Smoothing:
    """One smoothed output column.

    out: output column name. source: input column name. n: seed length; the output is
    NULL until n inputs are present. alpha: weight of each new input after the seed.
    """

    out: str
    source: str
    n: int
    alpha: float


def ema(out: str, source: str, n: int) -> Smoothing:
    """Exponential moving average with ``alpha = 2/(n+1)``, seeded by the mean of n values."""
    return Smoothing(out, source, n, 2.0 / (n + 1))


def wilder(out: str, source: str, n: int) -> Smoothing:
    """Wilder's smoothing (RMA) with ``alpha = 1/n``, seeded by the mean of n values."""
    return Smoothing(out, source, n, 1.0 / n)


def chunk_rows(specs: list[Smoothing], span_limit: float) -> int:
    decay = max(-math.log(1.0 - s.alpha) for s in specs)
    return max(1, int(span_limit / decay))


def smooth(
    df: DataFrame,
    specs: list[Smoothing],
    key: str = "symbol",
    order: str = "date",
    span_limit: float = 300.0,
) -> DataFrame:
    """Add one exponentially smoothed column per spec, all in the same window layers."""
    if not specs:
        return df
    for s in specs:
        if not 0.0 < s.alpha < 1.0:
            raise ValueError(f"alpha must lie strictly between 0 and 1 for {s.out}")
    rows = chunk_rows(specs, span_limit)
    w_all = over(key, order)
    w_cum = over(key, order, rows_frame(None, 0))
    w_before = over(key, order, rows_frame(None, -1))
    w_chunk = f"OVER (PARTITION BY {quote(key)}, _sm_chunk ORDER BY {quote(order)} {rows_frame(None, 0)})"

    def layer(frame: DataFrame, exprs: dict[str, str]) -> DataFrame:
        return frame.withColumns({name: F.expr(sql) for name, sql in exprs.items()})

    # Layer 1: row position, present-input count and running input sum.
    first = {"_sm_rn": f"row_number() {w_all}"}
    for i, s in enumerate(specs):
        x = quote(s.source)
        first[f"_sm_k{i}"] = f"count({x}) {w_cum}"
        first[f"_sm_s{i}"] = f"sum({x}) {w_cum}"
    out = layer(df, first)

    terms = {"_sm_chunk": f"floor((_sm_rn - 1) / {rows})"}
    for i, s in enumerate(specs):
        x = quote(s.source)
        terms[f"_sm_e{i}"] = f"CASE WHEN _sm_k{i} >= {s.n} THEN _sm_k{i} - {s.n} END"
        terms[f"_sm_c{i}"] = (
            f"CASE WHEN {x} IS NOT NULL AND _sm_k{i} = {s.n} THEN _sm_s{i} / {float(s.n)!r} "
            f"WHEN {x} IS NOT NULL AND _sm_k{i} > {s.n} THEN {s.alpha!r} * {x} ELSE 0.0D END"
        )
    out = layer(out, terms)

    # Layer 2: each chunk's base exponent (the first defined exponent in the chunk).
    out = layer(out, {f"_sm_b{i}": f"first(_sm_e{i}, true) {w_chunk}" for i in range(len(specs))})
    # Layer 3: running sum of inputs rescaled to the chunk base.
    out = layer(
        out,
        {
            f"_sm_q{i}": f"sum(_sm_c{i} * pow({1.0 - s.alpha!r}D, _sm_b{i} - _sm_e{i})) {w_chunk}"
            for i, s in enumerate(specs)
        },
    )
    out = layer(
        out,
        {
            f"_sm_l{i}": f"CASE WHEN _sm_e{i} IS NOT NULL THEN pow({1.0 - s.alpha!r}D, _sm_e{i} - _sm_b{i}) * _sm_q{i} END"
            for i, s in enumerate(specs)
        },
    )
    # Layer 4: value of every finished earlier chunk, taken at its last row.
    out = layer(
        out,
        {
            f"_sm_p{i}": (
                f"collect_list(CASE WHEN _sm_rn % {rows} = 0 AND _sm_e{i} IS NOT NULL "
                f"THEN named_struct('e', _sm_e{i}, 'v', _sm_l{i}) END) {w_before}"
            )
            for i in range(len(specs))
        },
    )
    final = {}
    for i, s in enumerate(specs):
        carried = f"aggregate(_sm_p{i}, 0.0D, (acc, p) -> acc + p.v * pow({1.0 - s.alpha!r}D, _sm_e{i} - p.e))"
        final[s.out] = f"CASE WHEN _sm_e{i} IS NOT NULL THEN _sm_l{i} + {carried} END"
    out = layer(out, final)
    return out.drop(*[c for c in out.columns if c.startswith("_sm_")])
