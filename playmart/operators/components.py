"""Connected components, and artists linked by a shared name or a shared song id.

Every node starts with the smallest neighbour as its label. A round takes over
the smallest label among a node's neighbours and then the label of its label, so
labels jump ever further and long chains need few rounds. Links are kept as
given: a group of any size is linked through one member, never through all
pairs. Each round's labels are written out, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of ``links`` (a, b).

    A link counts both ways; links of a node to itself make it a node, links to
    null are left out.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    both = stage(links.union(links.select("b", "a")).distinct(), "links")
    labels = stage(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels"
    )
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("offer"))
        taken = stage(
            labels.join(near, labels["node"] == near["a"]).select(
                "node", F.col("component").alias("was"), F.least("component", "offer").alias("component")
            ),
            "labels",
        )
        further = taken.select(F.col("node").alias("_node"), F.col("component").alias("_further"))
        labels = stage(
            taken.join(further, taken["component"] == further["_node"]).select(
                "node", F.col("_further").alias("component"), (F.col("_further") != F.col("was")).alias("moved")
            ),
            "labels",
        )
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")


def artist_groups(records: DataFrame) -> DataFrame:
    """(artist_id, group) memberships: one per distinct artist name and song id."""
    rows = records.where(F.col("artist_id").isNotNull())
    by_name = rows.where(F.col("artist_name").isNotNull()).select(
        "artist_id", F.concat(F.lit("name:"), F.col("artist_name")).alias("grp")
    )
    by_song = rows.where(F.col("song_id").isNotNull()).select(
        "artist_id", F.concat(F.lit("song:"), F.col("song_id")).alias("grp")
    )
    return by_name.unionByName(by_song).distinct()


def artist_credit_components(records: DataFrame) -> DataFrame:
    """artist_id, component (smallest artist_id reachable) and size of the component."""
    members = stage(artist_groups(records), "artist-groups")
    first = members.groupBy("grp").agg(F.min("artist_id").alias("b"))
    alone = records.select(F.col("artist_id").alias("a"), F.col("artist_id").alias("b"))
    links = members.join(first, "grp").select(F.col("artist_id").alias("a"), "b").union(alone)
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("artist_id"), "component", "size")


ARTIST_CREDIT_COMPONENTS_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT artist_id, artist_name, song_id FROM song_records WHERE artist_id IS NOT NULL),
e AS (SELECT DISTINCT x.artist_id AS src, y.artist_id AS dst
      FROM a x JOIN a y ON x.artist_name = y.artist_name OR x.song_id = y.song_id),
r(src, dst) AS (SELECT DISTINCT artist_id, artist_id FROM a
                UNION SELECT r.src, e.dst FROM r JOIN e ON r.dst = e.src),
c AS (SELECT src AS artist_id, min(dst) AS component FROM r GROUP BY src)
SELECT artist_id, component, count(*) OVER (PARTITION BY component) AS size FROM c"""
