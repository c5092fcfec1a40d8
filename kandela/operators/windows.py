"""Per-symbol row windows.

Every series is keyed by ``(symbol, date)`` and ordered by date; offsets count rows, not
calendar days. All windows here partition by the key's first column, so stacked windows
share one shuffle and one sort.

The helpers return single SQL expressions (``F.expr``): a feature table holds hundreds
of window expressions, and one parsed expression per column keeps plan construction
cheap compared with assembling each from many small Column calls.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_symbol(key: str = "symbol", order: str = "date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "symbol", order: str = "date") -> WindowSpec:
    """The n rows ending at the current one."""
    return by_symbol(key, order).rowsBetween(-(n - 1), 0)


def cumulative(key: str = "symbol", order: str = "date") -> WindowSpec:
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(key: str = "symbol", order: str = "date") -> WindowSpec:
    return by_symbol(key, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def quote(name: str) -> str:
    return f"`{name}`"


def over(key: str = "symbol", order: str = "date", frame: str | None = None) -> str:
    """SQL window clause partitioned by ``key`` and ordered by ``order``."""
    spec = f"PARTITION BY {quote(key)} ORDER BY {quote(order)}"
    return f"OVER ({spec} {frame})" if frame else f"OVER ({spec})"


def rows_frame(start: int | None, end: int | None) -> str:
    def bound(v, side):
        if v is None:
            return f"UNBOUNDED {side}"
        if v == 0:
            return "CURRENT ROW"
        return f"{-v} PRECEDING" if v < 0 else f"{v} FOLLOWING"

    return f"ROWS BETWEEN {bound(start, 'PRECEDING')} AND {bound(end, 'FOLLOWING')}"


def roll(fn, c: str, n: int, key: str = "symbol", order: str = "date") -> Column:
    """``fn(c)`` over the trailing n rows, NULL unless all n values are present.

    ``fn`` is a SQL aggregate name (``"avg"``) or the matching ``pyspark.sql.functions``
    function (``F.avg``).
    """
    name = fn if isinstance(fn, str) else fn.__name__
    w = over(key, order, rows_frame(-(n - 1), 0))
    x = quote(c)
    return F.expr(f"CASE WHEN count({x}) {w} = {n} THEN {name}({x}) {w} END")


def previous(c: str, k: int = 1, key: str = "symbol", order: str = "date") -> Column:
    return F.expr(f"lag({quote(c)}, {k}) {over(key, order)}")


def following(c: str, k: int = 1, key: str = "symbol", order: str = "date") -> Column:
    return F.expr(f"lead({quote(c)}, {k}) {over(key, order)}")


def running(fn: str, c: str, key: str = "symbol", order: str = "date") -> Column:
    """``fn(c)`` from the series' first row through the current one."""
    return F.expr(f"{fn}({c}) {over(key, order, rows_frame(None, 0))}")


def bar_count(key: str = "symbol", order: str = "date") -> Column:
    """Number of rows in the symbol's series, on every row."""
    return F.expr(f"count(1) {over(key, order, rows_frame(None, None))}")
