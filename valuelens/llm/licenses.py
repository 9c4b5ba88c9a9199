"""Which licences a text names, by ordered signatures over its words.

Words that signatures depend on select the few that a text may match, so most texts meet no expression at all.  Matches
are intervals of words.  One that lies inside another of the same or stronger evidence is left out: ``gpl`` inside
``gpl version 3`` says nothing new.  Everything is in SQL functions over one row, without a shuffle.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.license_rules import RULES

# Phrases whose every place counts, whatever the signatures say.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# How sure the three strengths of evidence make a licence.
_SURE = (1.0, 0.8, 0.4)
_SPAN = "start int, minus_end int, strength int, rule int, label string"


def _n_words(text: Column) -> Column:
    """Words of a text that has one blank before each."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(phrase: str, label: str) -> Column:
    """(label, n, first, last): how often a phrase occurs in ``words``, and its first and last place."""
    pieces = F.split("words", f" {phrase}(?= |$)")
    found = F.struct(F.lit(label).alias("label"), (F.size(pieces) - 1).cast("long").alias("n"), _n_words(pieces[0]).cast("long").alias("first"),
                     (F.col("n_words") - _n_words(F.element_at(pieces, -1)) - len(phrase.split())).cast("long").alias("last"))
    return F.when(F.contains("words", F.lit(f" {phrase}")), found)


def _rules() -> Column:
    rules = [{"strength": strength, "rule": k, "label": label, "keywords": keywords, "expression": f" (?:{expression})(?= |$)"}
             for k, (strength, label, keywords, expression) in enumerate(RULES)]
    return F.from_json(F.lit(json.dumps(rules)), "array<struct<strength int, rule int, label string, keywords array<string>, expression string>>")


def _spans(rule: Column) -> Column:
    """Where a rule matches ``words``, as intervals of words that sort with the longest first at each start."""
    marked = F.split(F.regexp_replace("words", rule["expression"], F.lit("\x01$0\x02")), " ")

    def places(mark: str) -> Column:
        return F.array_compact(F.transform(marked, lambda word, i: F.when(F.contains(word, F.lit(mark)), i)))

    starts, ends = places("\x01"), places("\x02")
    return F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"), rule["strength"].alias("strength"), rule["rule"].alias("rule"), rule["label"].alias("label")))


def _outermost(spans: Column) -> Column:
    """The first span of each label that lies in no earlier one of the same or stronger evidence."""
    def step(state: Column, span: Column) -> Column:
        reach = F.transform(state["reach"], lambda r, k: F.when(k + 1 >= span["strength"], F.greatest(r, -span["minus_end"])).otherwise(r))
        return F.when(-span["minus_end"] <= F.element_at(state["reach"], span["strength"]), state).otherwise(
            F.struct(reach.alias("reach"), F.when(F.exists(state["kept"], lambda k: k["label"] == span["label"]), state["kept"])
                     .otherwise(F.array_append(state["kept"], span)).alias("kept")))

    start = F.struct(F.array(*(F.lit(0) for _ in _SURE)).alias("reach"), F.array().cast(f"array<struct<{_SPAN}>>").alias("kept"))
    return F.aggregate(F.array_sort(spans), start, step, lambda state: state["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), with the licences its text names.

    Words are runs of letters, digits and characters beyond ASCII; only A-Z are put in lower case.  ``n_words`` counts them.
    ``n_base`` counts the places of ``PHRASES``, which may overlap, ``first_word`` and ``last_word`` are the first and last of
    these, counted from 0, else null, and ``base_labels`` their labels.  ``labels`` adds those of the signatures, and
    ``matches`` has (label, start, end) for the first place of each label they found.  Labels are distinct, sorted and joined by commas.
    ``score`` is how sure the strongest evidence is, 0 without any.  A null text counts as empty.  Rows of one doc_id are
    scanned on their own; other columns are ignored.
    """
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _LOWER)
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.rtrim(F.regexp_replace(F.concat(F.lit(" "), lower), _BETWEEN_WORDS, " ")).alias("words"))
    keywords = sorted({k for _, _, of_rule, _ in RULES for k in of_rule})
    places = words.withColumn("n_words", _n_words(F.col("words"))).select(
        "*", F.filter(F.array(*(_places(*p) for p in PHRASES)), lambda p: p["n"] > 0).alias("places"),
        F.array_intersect(F.split("words", " "), F.lit(keywords)).alias("seen"))
    matching = F.filter(_rules(), lambda r: F.arrays_overlap(r["keywords"], F.col("seen")) & F.rlike(F.col("words"), r["expression"]))
    spans = F.when(F.size("seen") > 0, _outermost(F.flatten(F.transform(matching, _spans)))).otherwise(F.array().cast(f"array<struct<{_SPAN}>>"))
    found = places.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "places", spans.alias("spans"))

    base = F.transform("places", lambda p: p["label"])
    strengths = F.concat(F.transform("spans", lambda s: s["strength"]), F.transform("places", lambda p: F.lit(len(_SURE))))
    strongest = F.array_min(strengths)
    return found.select(
        "doc_id", "n_words", F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform("spans", lambda s: s["label"]))), ",").alias("labels"),
        reduce(lambda score, k: score.when(strongest == k + 1, _SURE[k]), range(1, len(_SURE)), F.when(strongest == 1, _SURE[0])).otherwise(0.0).alias("score"),
        F.transform("spans", lambda s: F.struct(s["label"].alias("label"), s["start"].alias("start"), (-s["minus_end"]).alias("end"))).alias("matches"))
