"""Licence notices found by the Dice coefficient over word bigrams.

A text is normalised (lower case, runs of other characters than letters and
digits become one space) and compared as a whole, by paragraph and by line with
the normalised licence templates: twice the shared distinct bigrams over the
sum of both counts. The sizes bound that value, so a piece is compared only with
templates of a similar length.

A notice can also stand inside a longer line or run over several, so every run
of as many words as a template has is compared with it, too. Of runs that cover
one another by half, the one with the most bigrams in common with its template
counts: a notice of the LGPL is not one of the GPL as well.

Templates are the notices that works carry, short licence texts, and passages of
the long ones. A passage that another licence shares tells nothing and is left out.
All steps are built-in expressions.

A null or empty text has no notice, a piece or template of one word has no
bigram and matches nothing, and of templates with equal scores the last by
name counts.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.shared import let
from playmart.session import stage

#: The notices that works carry, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    *[
        (
            name,
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {title}"
            f" as published by the Free Software Foundation; either version {version} of the License, or (at your option)"
            " any later version.",
        )
        for name, work, title, version in [
            ("GPL-2.0", "program", "General Public License", "2"),
            ("GPL-3.0", "program", "General Public License", "3"),
            ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "library", "Lesser General Public License", "3"),
        ]
    ],
]

#: Licence texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: A text of more words than the first is known by its passages of as many words as the second.
WHOLE_WORDS, PASSAGE_WORDS = 300, 100
_GAP = r"[^\p{L}\p{N}]+"


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _bigrams(text: str) -> list[str]:
    tokens = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(tokens, tokens[1:], strict=False)})


def text_templates(least_dice: float) -> list[tuple[str, str]]:
    """Templates from the licence texts: short ones and their grants, and the telling passages of long ones."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    known = [(name, set(_bigrams(text))) for name, text in [*TEMPLATES, *texts.items()]]
    found = []
    for name, text in texts.items():
        words = _words(text)
        if len(words) <= WHOLE_WORDS:
            found += [(name, text), (name, text.split("\n\n")[0])]
            continue
        for start in [*range(0, len(words) - PASSAGE_WORDS, PASSAGE_WORDS), len(words) - PASSAGE_WORDS]:
            passage = " ".join(words[start : start + PASSAGE_WORDS])
            grams = set(_bigrams(passage))
            # A match shares at least this many.
            telling = len(grams) * least_dice / (2 - least_dice)
            if all(other == name or len(grams & theirs) < telling for other, theirs in known):
                found.append((name, passage))
    return found


def _pairs(tokens: Column) -> Column:
    """Each word with its successor."""
    return let(
        tokens,
        lambda w: F.when(
            F.size(w) > 1,
            F.transform(F.slice(w, 2, F.size(w)), lambda word, i: F.concat_ws(" ", F.get(w, i), word)),
        ).otherwise(F.array().cast("array<string>")),
    )


def _tokens(text: Column) -> Column:
    """The words of lower-case text."""
    return F.array_remove(F.split(text, _GAP), "")


def _any_of(clues: set[str]) -> str:
    """A pattern for any of the clues at the start of a word; equal beginnings are tried once."""

    def branch(rest: list[str]) -> str:
        if "" in rest:
            return ""
        heads: dict[str, list[str]] = {}
        for clue in rest:
            heads.setdefault(clue[0], []).append(clue[1:])
        parts = [(_GAP if head == " " else re.escape(head)) + branch(tails) for head, tails in sorted(heads.items())]
        return parts[0] if len(parts) == 1 else f"(?:{'|'.join(parts)})"

    return r"(?<![\p{L}\p{N}])" + branch(sorted(clues)) if clues else "$^"


def _clues(templates: list[list[str]], reach: float) -> str:
    """A pattern that every matching piece contains.

    A match shares a least number of a template's bigrams, so it can't miss all
    of the others and one more: those are looked for, longest first.
    """
    clues: set[str] = set()
    for grams in templates:
        spare = len(grams) - math.ceil(len(grams) * reach) + 1
        clues.update(sorted(grams, key=lambda g: (-len(g), g))[:spare])
    return _any_of(clues)


def _runs(rows: DataFrame, listed: DataFrame, lengths: list[int], least_dice: float, clue: str) -> DataFrame:
    """doc_id, piece and hit (dice, license) of the runs of words in ``text`` that fit a template of their length.

    Words are cut into blocks that overlap, so that each run lies in one; only a
    block that shares enough bigrams with a template is searched run by run.
    """
    reach = least_dice / (2 - least_dice)

    def blocks(w: Column, n: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0)), n)
        return F.transform(
            starts, lambda at: F.struct(n.alias("length"), at.alias("at"), F.slice(w, at + 1, 2 * n - 1).alias("words"))
        )

    cut = let(_tokens(F.col("text")), lambda w: F.flatten(F.transform(F.array(*map(F.lit, lengths)), lambda n: blocks(w, n))))
    # The number is given before a row is cut, so that its blocks share it.
    held = rows.withColumn("row", F.monotonically_increasing_id()).select("doc_id", "row", F.explode(cut).alias("block"))
    held = held.select("doc_id", "row", "block.*").where(F.array_join("words", " ").rlike(clue))
    held = held.withColumn("pairs", _pairs(F.col("words")))
    near = held.join(F.broadcast(listed), "length")
    near = near.where(F.size(F.array_intersect("pairs", "grams")) >= reach * F.size("grams"))

    def compare(start: Column) -> Column:
        own = F.array_distinct(F.slice("pairs", start + 1, F.col("length") - 1))
        return let(
            own,
            lambda g: let(
                F.size(F.array_intersect(g, F.col("grams"))),
                lambda shared: F.struct(
                    shared.alias("shared"), (2 * shared / (F.size(g) + F.size("grams"))).alias("dice"), start.alias("start")
                ),
            ),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - F.col("length"), F.lit(0)))
    fits = F.filter(F.transform(starts, compare), lambda x: x["dice"] >= least_dice)
    found = near.select("doc_id", "row", "license", "length", "at", "words", F.explode(fits).alias("fit"))
    first = F.col("at") + F.col("fit.start")
    run = F.struct(
        "fit.shared", "fit.dice", "license", first.alias("first"), (first + F.col("length")).alias("end"),
        F.array_join(F.slice("words", F.col("fit.start") + 1, F.col("length")), " ").alias("piece"),
    )
    found = found.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(run), asc=False).alias("runs"))

    def covered(x: Column, y: Column) -> Column:
        return 2 * (F.least(x["end"], y["end"]) - F.greatest(x["first"], y["first"])) > x["end"] - x["first"]

    kept = F.aggregate(
        "runs",
        F.slice("runs", 1, 0),
        lambda best, x: F.when(F.exists(best, lambda y: covered(x, y)), best).otherwise(F.concat(best, F.array(x))),
    )
    found = found.select("doc_id", F.explode(kept).alias("run"))
    return found.select("doc_id", "run.piece", F.struct("run.dice", "run.license").alias("hit"))


def scan_licenses(
    documents: DataFrame, templates: list[tuple[str, str]] | None = None, least_dice: float = 0.8
) -> DataFrame:
    """doc_id, license, dice and piece: the licences found, each with the piece that fits it best.

    A piece counts for the template it resembles most. Without ``templates``, the
    known notices and licence texts are looked for.
    """
    if templates is None:
        templates = TEMPLATES + text_templates(least_dice)
    known = [(name, len(_words(text)), grams) for name, text in templates if (grams := _bigrams(text))]
    listed = documents.sparkSession.createDataFrame(known, "license string, length int, grams array<string>")
    reach = least_dice / (2 - least_dice)

    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    clue = _clues([grams for _, _, grams in known], reach)
    held = stage(documents.select("doc_id", text.alias("text")).where(F.col("text").rlike(clue)), "clued")
    pieces = F.array_distinct(F.concat(F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", "\n")))
    rows = held.select("doc_id", F.explode(pieces).alias("piece")).where(F.col("piece").rlike(clue))
    rows = rows.withColumn("own", F.array_distinct(_pairs(_tokens(F.col("piece")))))
    near = F.size("own").between(F.size("grams") * reach, F.size("grams") / reach)
    dice = 2 * F.size(F.array_intersect("own", "grams")) / (F.size("own") + F.size("grams"))
    hits = rows.join(F.broadcast(listed), near).select("doc_id", "piece", F.struct(dice.alias("dice"), "license").alias("hit"))
    hits = hits.where(F.col("hit.dice") >= least_dice).groupBy("doc_id", "piece").agg(F.max("hit").alias("hit"))
    runs = _runs(held, listed, sorted({n for _, n, _ in known}), least_dice, clue)
    hits = hits.withColumn("whole", F.lit(True)).unionByName(runs.withColumn("whole", F.lit(False)))
    best = F.max_by(F.col("piece"), F.struct(F.col("hit.dice"), "whole", -F.length("piece"), F.col("piece")))
    return hits.groupBy("doc_id", F.col("hit.license").alias("license")).agg(
        F.max("hit.dice").alias("dice"), best.alias("piece")
    )
