"""Rule-based quality filter: a threshold table compiled into one Spark projection.

``measures`` computes what the rules look at, ``RULES`` states the allowed range
of each ratio, and ``judge`` turns both into columns. Everything is a built-in
expression over one row: no shuffle, no user function.

A null text counts as an empty one; a text under ten words fails. Stop
words are asked for only in longer texts whose ``lang`` has listed ones; without
such a column, or where it is null, they are not. Rows are judged one by one, so
repeated rows get equal verdicts and an empty table gives an empty result. Other
columns of the input are not touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.shared import let, words

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of the languages listed below, and the words a text needs before it must hold one.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "with", "be", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "ist", "nicht", "ein", "eine",
    "le", "les", "et", "des", "du", "une", "un", "est", "que", "pour", "dans", "par", "pas", "sur", "au",
    "el", "los", "las", "y", "de", "la", "en", "del", "se", "por", "una", "con", "su", "al", "no",
]
STOP_WORD_LANGUAGES = ["en", "de", "fr", "es"]
STOP_WORD_TEXT = 50

#: rule, measure, divided by, least and greatest allowed ratio (None: no bound).
RULES = [
    ("word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbols", "n_symbols", "n_words", None, 0.1),
    ("stop_words", "n_stop_words", "n_stop_word_text", 0.01, None),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
]


def _repeated_words(tokens: Column) -> Column:
    """Words covered by a five-word window whose words occur twice or more in the text."""

    def windows(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        )

    def covered(keys: Column) -> Column:
        marked = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

        def repeated(s: Column) -> Column:
            def has_twin(x: Column, k: Column) -> Column:
                return F.get(s, k - 1)["key"].eqNullSafe(x["key"]) | F.get(s, k + 1)["key"].eqNullSafe(x["key"])

            return F.array_sort(F.transform(F.filter(s, has_twin), lambda x: x["at"]))

        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            let(marked, repeated),
            start,
            lambda acc, at: F.struct(
                at.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total")
            ),
        )["total"]

    def count(w: Column) -> Column:
        found = let(windows(w), lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(0))
        return F.when(F.size(w) > WINDOW, found).otherwise(0)

    return count(tokens)


def measures(documents: DataFrame) -> Column:
    """A struct of the counts the rules use, each a long.

    ``n_stop_word_text`` is the number of words in a text that must hold stop words, else 0.
    """
    text = documents["text"]
    listed = documents["lang"].isin(STOP_WORD_LANGUAGES) if "lang" in documents.columns else F.lit(False)
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(w: Column, x: Column) -> Column:
        found = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
            "n_lines": F.size(x),
            "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
            "n_repeat_words": _repeated_words(w),
            "n_stop_words": F.size(F.filter(w, lambda word: F.lower(word).isin(STOP_WORDS))),
            "n_stop_word_text": F.when(listed & (F.size(w) >= STOP_WORD_TEXT), F.size(w)).otherwise(0),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in found.items()])

    return let(words(text), lambda w: let(lines, lambda x: count(w, x)))


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated passages."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def passes(m: Column, rules: list[tuple] = RULES) -> Column:
    """Whether a text with the measures ``m`` is kept: no base failure, every ratio in its range."""
    bounds = [~base_failed(m)]
    for _, measure, per, least, most in rules:
        if least is not None:
            bounds.append(m[measure] >= least * m[per])
        if most is not None:
            bounds.append(m[measure] <= most * m[per])
    return reduce(lambda a, b: a & b, bounds)


def judge(documents: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """doc_id, the measures, ``base_failed`` and ``kept`` for every document."""
    found = let(
        measures(documents),
        lambda m: F.struct(m.alias("m"), base_failed(m).alias("base_failed"), passes(m, rules).alias("kept")),
    )
    return documents.select("doc_id", F.inline(F.array(found))).select("doc_id", "m.*", "base_failed", "kept")


def keep_good(documents: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    return documents.where(let(measures(documents), lambda m: passes(m, rules)))
