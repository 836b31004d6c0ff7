"""Song and artist dimensions: first file per key wins, stored rows never change.

"First" is the smallest ``source_file``. The survivor is picked with
``min(struct(source_file, ...))`` per key, an aggregate that Spark combines
map-side before the shuffle, so a key held by a large share of the rows costs
one partial row per partition rather than one oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.plans.star_sql import on_star
from playmart.schemas import ARTISTS, SONGS

SONG_COLUMNS = [f.name for f in SONGS.fields]
ARTIST_COLUMNS = [f.name for f in ARTISTS.fields]


def first_per_key(rows: DataFrame, key: str, columns: list[str], order: str = "source_file") -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``order`` value.

    Ties on ``order`` go to the smallest remaining columns, so the result never
    depends on partitioning.
    """
    others = [c for c in columns if c != key]
    packed = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(packed)
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in others])
        .select(*columns)
    )


def song_is_loadable() -> Column:
    return F.col("song_id").isNotNull() & F.col("artist_id").isNotNull() & F.col("year").isNotNull()


def candidate_songs(records: DataFrame, order: str = "source_file") -> DataFrame:
    """Loadable song rows with the column that orders them."""
    return records.where(song_is_loadable()).select(order, *SONG_COLUMNS)


def candidate_artists(records: DataFrame, order: str = "source_file") -> DataFrame:
    """Artist rows of all records with an artist_id, with the column that orders them."""
    return records.where(F.col("artist_id").isNotNull()).select(
        order,
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def build_songs(records: DataFrame, order: str = "source_file") -> DataFrame:
    """The songs table from song records, into an empty target; the smallest ``order`` wins."""
    return first_per_key(candidate_songs(records, order), "song_id", SONG_COLUMNS, order)


def build_artists(records: DataFrame, order: str = "source_file") -> DataFrame:
    """The artists table from song records, even where that record's song lost."""
    return first_per_key(candidate_artists(records, order), "artist_id", ARTIST_COLUMNS, order)


def rejected_songs(records: DataFrame) -> DataFrame:
    """Song records refused for the songs table, with the reason."""
    reason = F.concat_ws(
        ",",
        F.when(F.col("song_id").isNull(), F.lit("null_song_id")),
        F.when(F.col("artist_id").isNull(), F.lit("null_artist_id")),
        F.when(F.col("year").isNull(), F.lit("null_year")),
    )
    return records.where(~song_is_loadable()).withColumn("reason", reason)


def insert_if_absent(target: DataFrame, batch_first: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch_first`` whose key is not stored in ``target``.

    ``batch_first`` is already one row per key. The anti join keeps stored rows
    untouched; AQE chooses broadcast or shuffle by the runtime size of the target.
    """
    return batch_first.join(target.select(key), on=key, how="left_anti")


def insert_songs(target: DataFrame, records: DataFrame) -> DataFrame:
    """Stored songs unchanged plus the first loadable row of each unseen song_id."""
    new = insert_if_absent(target, build_songs(records), "song_id")
    return target.select(*SONG_COLUMNS).unionByName(new)


def insert_artists(target: DataFrame, records: DataFrame) -> DataFrame:
    """Stored artists unchanged plus the first row of each unseen artist_id."""
    new = insert_if_absent(target, build_artists(records), "artist_id")
    return target.select(*ARTIST_COLUMNS).unionByName(new)


# The same results in DuckDB SQL. By the merge laws, inserting the later files into the
# tables built from the earlier ones equals building from all files at once.
LOAD_SONG_CATALOGUE_SQL = on_star("SELECT * FROM songs")
INSERT_SONGS_SQL = LOAD_SONG_CATALOGUE_SQL
INSERT_ARTISTS_SQL = on_star("SELECT * FROM artists")
