"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared in lower case, without blanks at their ends.  Equal lines of any length are found by a hash.  For
others, each word becomes a number below 65,536, and each line gets 24 minwise values of its pairs of neighbouring numbers.
Lines that agree on three of the four values of a chunk agree on its first or its last two, which bring them together under a
key.  An edit takes at most one word out and puts one in, so lines whose words alone differ in more than the edits allowed could
change are told apart by 512 bits, each the parity of some words' count.  The other pairs are confirmed by their edit distance in
words.  One line of every connected group stays.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.grouping import Steps, group_similar

_CHUNKS, _LANES, _LEAST_EQUAL = 6, 4, 5
_SKETCH = [f"s{k}" for k in range(_CHUNKS)]
_PARITY = [f"p{k}" for k in range(8)]
# The least hash after a XOR is the one nearest to the mask.  The masks of a chunk differ in their first two bits and so
# pick different pairs; each chunk has a hash of its own.
_MASKS = [(k % _LANES - 2 << 62) + int(r) for k, r in enumerate(np.random.default_rng(11).integers(0, 1 << 62, _CHUNKS * _LANES))]
# Thai, Lao, Burmese, Khmer, Japanese and Chinese set no blanks between words: each character counts as a word.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line_id, line) of every line that is not blank; in ``line`` a blank ends each word."""
    spaced = F.when((F.octet_length("line") > F.length("line")) & F.col("line").rlike(_UNSPACED),
                    F.regexp_replace("line", _UNSPACED, "$0 ")).otherwise(F.col("line"))
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(r"\S"))
            .select("doc_id", "line_no", F.trim(F.lower("line")).alias("line"))
            .select("doc_id", "line_no", F.xxhash64("line").alias("line_id"), spaced.alias("line")))


def _code(word: Column) -> Column:
    """One of 49,152 numbers that are characters of their own and have four hexadecimal digits in UTF-16."""
    return F.pmod(F.hash(word), F.lit(49_152)) + 0x1000


def _kinds(lines: DataFrame) -> DataFrame:
    """(id, doc_id, size, sketch) of every different line, with the smallest doc_id that has it and its number of words."""
    pairs = (lines.select("line_id", "doc_id", F.split("line", " ").alias("words"))
             .select("line_id", "doc_id", F.size("words").alias("size"), "words")
             .select("*", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("size") - 1))).alias("at"))
             .select("line_id", "doc_id", "size", _code(F.get("words", F.col("at") - 1)).alias("p"), _code(F.get("words", F.col("at"))).alias("q"))
             .select("line_id", "doc_id", "size", *(F.xxhash64(F.lit(c), "p", "q").alias(f"h{c}") for c in range(_CHUNKS))))
    least = pairs.groupBy(F.col("line_id").alias("id")).agg(
        F.min("doc_id").alias("doc_id"), F.min("size").alias("size"),
        *(F.min(F.col(f"h{k // _LANES}").bitwiseXOR(F.lit(m))).alias(f"m{k}") for k, m in enumerate(_MASKS)))
    packed = []
    for c, name in enumerate(_SKETCH):
        value = F.lit(0).cast("long")
        for k in range(_LANES):
            value = value.bitwiseOR(F.shiftleft(F.col(f"m{_LANES * c + k}").bitwiseAND(F.lit(0xFFFF)), 16 * k))
        packed.append(value.alias(name))
    return least.select("id", "doc_id", "size", *packed)


def _keys(chunk: int) -> list[Column]:
    """The two keys of a chunk: their number with the first or the last two of its four values."""
    value = F.col(_SKETCH[chunk])
    return [half.bitwiseOR(F.lit(2 * chunk + k << 32)) for k, half in enumerate((value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32)))]


def _odd_lanes(x: str, y: str, chunk: int) -> Column:
    """How many of the four values of a chunk differ between two sketches."""
    odd = F.col(f"{x}.{_SKETCH[chunk]}").bitwiseXOR(F.col(f"{y}.{_SKETCH[chunk]}"))
    # A value that is not zero carries into the highest of its 16 bits; the sign is set apart so that no sum overflows.
    sign, low = -1 << 63, 0x7FFF7FFF7FFF7FFF
    carried = (odd.bitwiseAND(F.lit(low)) + F.lit(low + sign)).bitwiseXOR(F.lit(sign))
    return F.bit_count(carried.bitwiseOR(odd).bitwiseAND(F.lit(~low)))


def _differing(x: str, y: str) -> Column:
    """How many of the 24 values of two sketches differ."""
    return reduce(add, (_odd_lanes(x, y, c) for c in range(_CHUNKS)))


def _first_key(x: str, y: str) -> Column:
    """The first key that two lines share in a chunk where at most one value differs, as a bit at its number; null if there is none."""
    return F.coalesce(*(F.when(_odd_lanes(x, y, c) <= 1, F.when(
        F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}")).bitwiseAND(F.lit(0xFFFFFFFF)) == 0, 1 << 2 * c).otherwise(2 << 2 * c)) for c, s in enumerate(_SKETCH)))


def _parity(part: int) -> Column:
    """64 of the bits that tell whether the words of ``codes`` that fall there are odd in number."""
    return F.aggregate(F.filter("codes", lambda c: F.shiftright(c, 6) % len(_PARITY) == part), F.lit(0).cast("long"),
                       lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), c % 64)))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``lines_dropped``.

    Lines repeat if, in lower case and trimmed, they are within an edit distance of ``100 - percent`` % of the longer one,
    counted in words, or in characters where a script sets no blanks.  Equal lines are always found, others if enough of
    their pairs of neighbouring words agree; lines of fewer than five words only if equal.  Of a connected group the line
    in the document with the smallest doc_id stays, there at its first place.  Only blank lines are left alone.  Rows of
    one doc_id count as one document.  A null text stays null, and a text that loses every line becomes empty.  Other columns
    pass through; a ``lines_dropped`` that ``docs`` already has is replaced.
    """
    docs = docs.drop("lines_dropped")
    steps = Steps(docs.sparkSession)
    lines = steps.write("lines", _lines(docs.select("doc_id", "text")))
    kinds = steps.write("kinds", _kinds(lines))
    # Most keys belong to one line only.  They are dropped two chunks at a time, so that few of them are on disk at once.
    shared = []
    for c in range(0, _CHUNKS, 2):
        steps.free_shuffles()
        all_keys = kinds.select("id", F.explode(F.array(*_keys(c), *_keys(c + 1))).alias("key"))
        often = all_keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
        shared.append(steps.write(f"keys {c}", all_keys.join(often, "key")))
        del all_keys, often
    keys = reduce(DataFrame.unionByName, shared)
    codes = F.transform(F.split("line", " "), _code)
    texts = steps.write("texts", lines.select(F.col("line_id").alias("id"), "line").join(keys.select("id").distinct(), "id", "left_semi")
                        .groupBy("id").agg(F.max("line").alias("line")).select("id", codes.alias("codes"))
                        .select("id", F.decode(F.unhex(F.array_join(F.transform("codes", F.hex), "")), "UTF-16BE").alias("line"),
                                *(_parity(k).alias(p) for k, p in enumerate(_PARITY))))
    items = steps.write("items", kinds.drop("doc_id").join(texts.drop("line"), "id"))
    places = steps.write("places", lines.drop("line"))
    steps.remove("lines")
    steps.free_shuffles()

    def near(x: str, y: str) -> Column:
        sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
        odd = reduce(add, (F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in _PARITY))
        under = F.call_function("shiftleft", F.lit(1), F.shiftrightunsigned(F.col(f"{x}.key"), 32).cast("int"))
        return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (_differing(x, y) <= _CHUNKS * _LANES - _LEAST_EQUAL)
                # Words that only one line has room for are put in without taking another out.
                & (100 * (odd + F.abs(sizes[0] - sizes[1])) <= 2 * (100 - percent) * F.greatest(*sizes))
                & (_first_key(x, y).bitwiseAND(F.coalesce(under, F.lit(-1))) != 0))

    def confirm(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("p")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("line").alias("q")), "b")
                # Dealt out anew, as few bytes of pairs can be much work.
                .repartition(4 * docs.sparkSession.sparkContext.defaultParallelism, "a", "b")
                .withColumn("most", F.expr(f"cast(greatest(length(p), length(q)) * {100 - percent} div 100 as int)"))
                # Most pairs are much closer than they need be, which a narrow search tells at less cost.
                .where("levenshtein(p, q, most div 8) >= 0 or levenshtein(p, q, most) >= 0").select("a", "b"))

    groups = group_similar(items, keys, _differing, near, confirm)
    steps.remove("texts")
    steps.remove("items")
    for c in range(0, _CHUNKS, 2):
        steps.remove(f"keys {c}")
    placed = groups.join(kinds.select("id", "doc_id"), "id")
    kept = placed.groupBy("component").agg(F.min_by("id", F.struct("doc_id", "id")).alias("id"))
    losers = groups.join(kept.select("id"), "id", "left_anti").select("id")
    stay = (kinds.select(F.col("id").alias("line_id"), "doc_id").join(losers.withColumnRenamed("id", "line_id"), "line_id", "left_anti")
            .join(places.groupBy("line_id", "doc_id").agg(F.min("line_no").alias("line_no")), ["line_id", "doc_id"]))
    gone = "_".join(["gone", *docs.columns])
    dropped = (places.select("doc_id", "line_no").distinct().join(stay, ["doc_id", "line_no"], "left_anti")
               .groupBy("doc_id").agg(F.collect_list("line_no").alias(gone)))
    parts = F.split("text", "\n")
    return (docs.join(dropped, "doc_id", "left")
            .withColumn("lines_dropped", F.coalesce(F.size(gone), F.lit(0)))
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(
                F.array_join(F.filter(parts, lambda line, i: ~F.array_contains(gone, i)), "\n")))
            .select(*docs.columns, "lines_dropped"))
