"""Matching plays whose title, artist or length differs from the catalogue only in its writing.

Texts are alike when they are equal without outer white space, letter case and
the way accents are encoded (Unicode's canonical caseless match). Folding needs
Python; it runs on distinct keys only, never on every play.
"""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmart.operators.facts import MATCH_KEYS


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    """The form in which texts that are alike are equal; null stays null."""
    return texts.map(lambda t: normalize("NFD", normalize("NFD", t.strip()).casefold()), na_action="ignore")


def recover_plays(unmatched: DataFrame, songs: DataFrame, artists: DataFrame, max_seconds: float = 1.0) -> DataFrame:
    """Unmatched plays that a song with a like title and artist explains, at most ``max_seconds`` longer or shorter.

    The song nearest in duration counts, then the smallest song_id;
    ``candidates`` is the number of such songs. Repeated plays repeat.
    """
    keys = unmatched.select(*MATCH_KEYS).distinct()
    keys = keys.select(*MATCH_KEYS, folded("song").alias("_title"), folded("artist").alias("_name"))
    known = songs.join(artists.select("artist_id", "name"), "artist_id").select(
        "song_id", "artist_id", "duration", folded("title").alias("_title"), folded("name").alias("_name")
    )
    gap = F.abs(F.col("duration") - F.col("length"))
    best = keys.join(known, ["_title", "_name"]).where(gap <= max_seconds).groupBy(*MATCH_KEYS).agg(
        F.min(F.struct(gap.alias("gap"), "song_id", "artist_id")).alias("_best"), F.count(F.lit(1)).alias("candidates")
    )
    return unmatched.join(best, MATCH_KEYS).select(
        "source_file", "line_no", *MATCH_KEYS, "_best.song_id", "_best.artist_id", "candidates"
    )
