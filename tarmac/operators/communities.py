"""Blocks of airports that mostly fly among themselves.

Airports are grouped so that modularity cannot be raised by moving one airport or by
merging two communities. Each round rates all such changes at once. At first half of the
airports go where each gains most, for as long as the whole gains by it. Then changes are
made whose gains add up exactly, as they have no community in common: those that are
the best one of both communities they concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.dimensions import bounded_broadcast
from tarmac.operators.graph import nodes
from tarmac.session import scratch_dir

#: Changes that gain less than this are not made.
LEAST_GAIN = 5e-7


def undirected(edges: DataFrame) -> DataFrame:
    """a, b and w: flights between two different airports in either direction; each pair stands there both ways."""
    ends = F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))
    return edges.where("src <> dst").select(ends.alias("x"), "volume").groupBy("x.a", "x.b").agg(F.sum("volume").alias("w"))


def _links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Flights between each airport (a, strength, home) and each community that it has flights to."""
    return (pairs.join(members, "a").join(members.select(F.col("a").alias("b"), F.col("home").alias("to")), "b")
            .select("a", "strength", "home", "to", "w"))


def _changes(pairs: DataFrame, members: DataFrame, total: float, number: int) -> DataFrame:
    """Every change with a gain: all of ``home``, or only ``mover`` if given, goes to ``to``."""
    own, alone = F.col("home").alias("to"), F.concat_ws(" ", "a", F.lit(number)).alias("to")
    none = F.lit(0.0).alias("w")
    links = (_links(pairs, members).unionByName(members.select("a", "strength", "home", own, none)).unionByName(members.select("a", "strength", "home", alone, none))
             .groupBy("a", "strength", "home", "to").agg(F.sum("w").alias("w")))
    sizes = members.groupBy("home").agg(F.sum("strength").alias("home_strength"))
    links = (links.join(sizes, "home").join(sizes.select(F.col("home").alias("to"), F.col("home_strength").alias("to_strength")), "to", "left")
             .withColumn("to_strength", F.coalesce("to_strength", F.lit(0.0)))
             .withColumn("w_home", F.sum(F.when(F.col("to") == F.col("home"), F.col("w"))).over(Window.partitionBy("a"))).where(F.col("to") != F.col("home")))

    def gain(w, one, other):
        return 2 * w / total - 2 * one * other / total ** 2

    s = F.col("strength")
    moves = links.select((gain(F.col("w"), s, F.col("to_strength")) - gain(F.col("w_home"), s, F.col("home_strength") - s)).alias("gain"), "home", "to", F.col("a").alias("mover"))
    merges = (links.where("home < to AND to_strength > 0").groupBy("home", "to", "home_strength", "to_strength").agg(F.sum("w").alias("w"))
              .select(gain(F.col("w"), F.col("home_strength"), F.col("to_strength")).alias("gain"), "home", "to", F.lit(None).cast("string").alias("mover")))
    return moves.unionByName(merges).where(F.col("gain") > LEAST_GAIN)


def _half_of_moves(changes: DataFrame, number: int) -> DataFrame:
    """The best move of every second airport, by a hash that differs in each round."""
    return (changes.where(F.col("mover").isNotNull() & (F.xxhash64("mover", F.lit(number)) % 2 == 0)).groupBy("mover")
            .agg(F.max(F.struct("gain", "home", "to")).alias("change")).select("change.home", "change.to", "mover"))


def _separate_changes(changes: DataFrame) -> DataFrame:
    """Changes that are the best one of both communities they concern."""
    best = changes.select(F.explode(F.array("home", "to")).alias("of"), F.struct("gain", "home", "to", "mover").alias("change")).groupBy("of").agg(F.max("change").alias("change"))
    return best.groupBy("change").agg(F.count(F.lit(1)).alias("of")).where("of = 2").select("change.home", "change.to", "change.mover")


def _changed(members: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """The members after these changes, kept below ``path``.

    They are written and read again: a checkpoint would carry what Spark knows of
    their values from round to round, and planning would take ever longer.
    """
    m, c = members.alias("m"), changes.alias("c")
    concerned = (F.col("m.home") == F.col("c.home")) & (F.col("c.mover").isNull() | (F.col("c.mover") == F.col("m.a")))
    changed = m.join(c, concerned, "left").select("m.a", "m.strength", F.coalesce("c.to", "m.home").alias("home"))
    changed.write.parquet(path)
    return members.sparkSession.read.schema(changed.schema).parquet(path)


def _shares(pairs: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """What each community (home) adds to the modularity."""
    inside = _links(pairs, members).where(F.col("home") == F.col("to")).groupBy("home").agg(F.sum("w").alias("w"))
    share = F.coalesce("w", F.lit(0.0)) / total - F.pow(F.col("strength") / total, 2)
    return members.groupBy("home").agg(F.sum("strength").alias("strength")).join(inside, "home", "left").select("home", share.alias("share"))


def route_graph_communities(edges: DataFrame) -> DataFrame:
    """Community of each airport, named by its smallest code, with its size and the modularity of the whole grouping."""
    airports = nodes(edges).select(F.col("hub").alias("a"))
    pairs = undirected(edges).checkpoint()
    total = pairs.agg(F.sum("w")).first()[0] or 0.0
    members = (airports.join(pairs.groupBy("a").agg(F.sum("w").alias("strength")), "a", "left")
               .select("a", F.coalesce("strength", F.lit(0.0)).alias("strength"), F.col("a").alias("home")).checkpoint())
    folder = scratch_dir(edges.sparkSession, "communities")
    pairs, number, reached = bounded_broadcast(pairs), 0, -1.0
    while total:
        number += 1
        changes = _changes(pairs, members, total, number)
        if reached is not None:
            tried = _changed(members, _half_of_moves(changes, number), f"{folder}/tried-{number}")
            modularity = _shares(pairs, tried, total).agg(F.sum("share")).first()[0]
            if modularity > reached + LEAST_GAIN:
                members, reached = tried, modularity
                continue
            reached = None
        changes = _separate_changes(changes).checkpoint()
        if changes.isEmpty():
            break
        members = _changed(members, changes, f"{folder}/changed-{number}")
    found = members.groupBy("home").agg(F.min("a").alias("community"), F.count(F.lit(1)).cast("int").alias("community_size"))
    found = found.join(_shares(pairs, members, total or 1.0), "home").withColumn("modularity", F.sum("share").over(Window.partitionBy()))
    return members.join(found, "home").select(F.col("a").alias("airport_code"), "community", "community_size", "modularity")
