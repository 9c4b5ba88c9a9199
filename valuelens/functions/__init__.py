"""Column builders: rounding, clipping, keyed draws, bands and text helpers."""

from valuelens.functions.numeric import clip, round_half_even
from valuelens.functions.keyed import keyed_normal, keyed_uniform
from valuelens.functions.bands import Band, band_label, band_order
from valuelens.functions.text import clean_category, contains_text

__all__ = [
    "clip", "round_half_even",
    "keyed_normal", "keyed_uniform",
    "Band", "band_label", "band_order",
    "clean_category", "contains_text",
]
