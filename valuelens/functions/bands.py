"""Ordered bands over a numeric column.

``Band(label, low, high, closed)`` covers ``(low, high]`` when ``closed='right'`` and
``[low, high)`` when ``closed='left'``; ``None`` leaves a side open.  A value outside
every band, or NULL, gets NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    label: str
    low: float | None
    high: float | None
    closed: str = "right"

    def contains(self, c: Column) -> Column:
        cond = F.lit(True)
        if self.closed == "right":
            if self.low is not None:
                cond = cond & (c > F.lit(self.low))
            if self.high is not None:
                cond = cond & (c <= F.lit(self.high))
        else:
            if self.low is not None:
                cond = cond & (c >= F.lit(self.low))
            if self.high is not None:
                cond = cond & (c < F.lit(self.high))
        return cond


def band_label(col: Column, bands: list[Band] | tuple[Band, ...]) -> Column:
    """Label of the first band holding the value, else NULL."""
    out = None
    for b in bands:
        out = F.when(b.contains(col), F.lit(b.label)) if out is None else out.when(b.contains(col), F.lit(b.label))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(None)))


def band_order(col: Column, bands: list[Band] | tuple[Band, ...]) -> Column:
    """1-based position of the band holding the value, else NULL."""
    out = None
    for i, b in enumerate(bands, start=1):
        out = F.when(b.contains(col), F.lit(i)) if out is None else out.when(b.contains(col), F.lit(i))
    return F.when(col.isNull(), F.lit(None).cast("int")).otherwise(out.otherwise(F.lit(None)))


def right_closed_bands(edges: list[float], labels: list[str] | None = None) -> tuple[Band, ...]:
    """Bands ``(e0, e1], (e1, e2], ...``; default labels look like ``(0, 30]``."""
    out = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        label = labels[i] if labels else f"({_num(lo)}, {_num(hi)}]"
        out.append(Band(label, lo, hi, "right"))
    return tuple(out)


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)
