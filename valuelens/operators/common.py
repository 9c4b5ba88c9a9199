"""Small shared DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars`` to every row of ``df``.

    ``scalars`` must be a global aggregate (at most one row), so the broadcast side
    has a fixed size and no row is repeated; with zero rows the result is empty."""
    return df.join(F.broadcast(scalars), how="cross")
