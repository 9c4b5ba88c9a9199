"""Numeric column helpers that keep NULL semantics and numpy-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` places, ties to even, as numpy does: ``rint(x*10^d)/10^d``.

    Spark's ``round``/``bround`` work on the decimal text of a double and disagree with
    numpy on many values; scaling and ``rint`` reproduce the binary-float result.
    """
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10 ** digits)
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clip(col: Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip to ``[lower, upper]``; NULL stays NULL (``greatest`` would turn it into the bound)."""
    out = col
    if lower is not None:
        out = F.when(out.isNull(), None).when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out.isNull(), None).when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    return out
