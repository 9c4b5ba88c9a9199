"""Text helpers: category normalisation and literal substring search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_category(col: Column) -> Column:
    """Trim blanks and lower-case; NULL stays NULL."""
    return F.lower(F.trim(col))


def contains_text(col: Column, text: str) -> Column:
    """Case-insensitive literal substring test (``%`` and ``_`` are ordinary characters).

    An empty search matches every row, NULL included; otherwise NULL never matches.
    """
    if text == "":
        return F.lit(True)
    return F.coalesce(F.lower(col).contains(F.lit(text.lower())), F.lit(False))
