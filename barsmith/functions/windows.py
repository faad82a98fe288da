"""Window specifications and column helpers shared by the ordered operators.

All ordered operators take ``keys`` (the series key columns) and ``ts`` (the
ordering column).  ``(keys, ts)`` must be unique.  Frames count rows, never
time, so a frame of ``n`` rows is ``rowsBetween(-(n - 1), 0)``.

Every window built here partitions by the same keys and orders by the same
column, so Spark evaluates stacked windows over one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

KEYS = ("symbol",)
TS = "ts"


def series(keys: Sequence[str] = KEYS, ts: str = TS) -> WindowSpec:
    """Ordered window over one series: ``partitionBy(keys).orderBy(ts)``."""
    return Window.partitionBy(*keys).orderBy(ts)


def trailing(n: int, keys: Sequence[str] = KEYS, ts: str = TS) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series(keys, ts).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str] = KEYS, ts: str = TS) -> WindowSpec:
    """All rows from the start of the series to the current one."""
    return series(keys, ts).rowsBetween(Window.unboundedPreceding, 0)


def whole(keys: Sequence[str] = KEYS) -> WindowSpec:
    """The whole series, unordered (for per-series statistics)."""
    return Window.partitionBy(*keys)


def roll(fn, col: Column | str, n: int, keys: Sequence[str] = KEYS, ts: str = TS) -> Column:
    """``fn`` over the trailing ``n`` rows, null unless all ``n`` values are non-null.

    Spark returns a value for a partial frame; a rolling statistic here needs
    a full frame of non-null inputs.
    """
    c = F.col(col) if isinstance(col, str) else col
    w = trailing(n, keys, ts)
    return F.when(F.count(c).over(w) == n, fn(c).over(w))


def lag(col: Column | str, k: int = 1, keys: Sequence[str] = KEYS, ts: str = TS) -> Column:
    return F.lag(col, k).over(series(keys, ts))


def lead(col: Column | str, k: int = 1, keys: Sequence[str] = KEYS, ts: str = TS) -> Column:
    return F.lead(col, k).over(series(keys, ts))


def row_index(keys: Sequence[str] = KEYS, ts: str = TS) -> Column:
    """Row number within the series, starting at 0."""
    return F.row_number().over(series(keys, ts)) - 1


def ffill(col: Column | str, keys: Sequence[str] = KEYS, ts: str = TS) -> Column:
    """Last non-null value at or before the current row."""
    return F.last(col, ignorenulls=True).over(running(keys, ts))


def bfill(col: Column | str, keys: Sequence[str] = KEYS, ts: str = TS) -> Column:
    """First non-null value at or after the current row.

    Uses a running frame over descending ``ts``: a frame from the current row
    to ``unboundedFollowing`` is recomputed for every row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(col, ignorenulls=True).over(w)


def safe_div(num: Column, den: Column) -> Column:
    """Division that is null for a null or zero denominator (ANSI-safe)."""
    return F.try_divide(num, F.when(den != 0, den))


def ratio_change(x: Column, base: Column) -> Column:
    """``x / base - 1``, null for a null or zero base."""
    return safe_div(x, base) - 1


def log_ratio(x: Column, base: Column) -> Column:
    """``ln(x / base)``, null unless the ratio is positive."""
    r = safe_div(x, base)
    return F.when(r > 0, F.log(r))


def finite_or_null(x: Column) -> Column:
    """``x`` when it is a finite number; NaN and infinities become null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def floor_at(x: Column, lo: float) -> Column:
    """Raise values below ``lo`` to ``lo``; null stays null (``greatest`` would not)."""
    return F.when(x < lo, F.lit(lo)).otherwise(x)


def round_half_even(x: Column, places: int) -> Column:
    """``x`` rounded by its exact binary value, not by its shortest decimal form; for magnitudes up to 1000.

    The float part of ``x`` and the rest are multiplied without error, so their
    sum tells on which side of the midpoint between two decimals ``x`` lies.
    """
    scale = 10 ** places
    size = F.abs(x)
    low = F.floor(size * scale)
    head = size.cast("float").cast("double")
    beyond = (head * (2 * scale) - (2 * low + 1)) + (size - head) * (2 * scale)
    up = F.when((beyond > 0) | ((beyond == 0) & (low % 2 == 1)), 1).otherwise(0)
    return F.signum(x) * (low + up) / F.lit(float(scale))
