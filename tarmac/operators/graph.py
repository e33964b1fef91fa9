"""Route graph metrics as iterative DataFrame jobs.

The graph is the set of flown directed routes (one edge per route) with
weight = max(0.1, rounded mean arrival delay) and volume = flights. All state
lives in DataFrames partitioned by the source airport of a shortest-path
search, and every round is a join plus an aggregation; the driver only reads
one scalar per round to decide whether to stop.

Betweenness (Brandes' algorithm, expressed as rounds over all sources at once):
  1. distances: Bellman-Ford relaxation from every source until no distance
     improves (weights are scaled to integer tenths, so ties are exact);
  2. sigma (number of shortest paths): pushed forward along tight edges
     (dist[s,u] + w = dist[s,v]) level by level, where a node's level is the
     hop count of its longest tight path from s;
  3. delta (dependency): pushed backward along the same tight edges from the
     deepest level to the shallowest;
  4. betweenness(v) = sum over sources s != v of delta[s, v], normalised by
     (n - 1)(n - 2).

PageRank is the power iteration with the random-walk rules of the route
screen (volume-weighted steps, uniform jump from nodes without out-edges).

Each round's result is checkpointed to the shared folder so lineage stays
short and a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.dimensions import bounded_broadcast
from tarmac.operators.metrics import ROUTE_PERFORMANCE_SQL as _ROUTES_SQL

WEIGHT_FLOOR = 0.1


def route_edges(route_performance: DataFrame) -> DataFrame:
    """One edge per route: src, dst, volume (flights), weight (rounded mean arrival delay)."""
    return route_performance.select(
        F.col("orig_code").alias("src"), F.col("dest_code").alias("dst"),
        F.col("total_flights").cast("double").alias("volume"),
        F.greatest(F.lit(WEIGHT_FLOOR), F.col("avg_arr_delay")).cast("double").alias("weight"))


def nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("hub"))
            .unionByName(edges.select(F.col("dst").alias("hub"))).distinct())


def degrees(edges: DataFrame) -> DataFrame:
    out_deg = edges.groupBy(F.col("src").alias("hub")).agg(F.count(F.lit(1)).alias("outbound_connections"))
    in_deg = edges.groupBy(F.col("dst").alias("hub")).agg(F.count(F.lit(1)).alias("inbound_connections"))
    both = in_deg.join(out_deg, "hub", "full")
    i = F.coalesce(F.col("inbound_connections"), F.lit(0)).cast("int")
    o = F.coalesce(F.col("outbound_connections"), F.lit(0)).cast("int")
    return both.select("hub", i.alias("inbound_connections"), o.alias("outbound_connections"),
                       (i + o).cast("int").alias("total_corridors"))


def _pin(df: DataFrame) -> DataFrame:
    """Materialize one round in the shared checkpoint folder (cuts lineage)."""
    return df.checkpoint(eager=True)


def _tenths(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst", F.round(F.col("weight") * 10).cast("long").alias("w"))


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """dist(s, v) in integer tenths for every source s and every v reachable from s."""
    e = bounded_broadcast(_tenths(edges))
    dist = _pin(sources.select(F.col("hub").alias("s"), F.col("hub").alias("v"),
                               F.lit(0).cast("long").alias("d")))
    frontier = dist
    while True:
        cand = (frontier.join(e, frontier["v"] == e["src"])
                .select("s", F.col("dst").alias("v"), (F.col("d") + F.col("w")).alias("d")))
        best = cand.groupBy("s", "v").agg(F.min("d").alias("d"))
        improved = (best.join(dist.withColumnRenamed("d", "_old"), ["s", "v"], "left")
                    .where(F.col("_old").isNull() | (F.col("d") < F.col("_old")))
                    .select("s", "v", "d"))
        improved = _pin(improved)
        if improved.limit(1).count() == 0:
            return dist
        dist = _pin(dist.join(improved.select("s", "v"), ["s", "v"], "left_anti")
                    .unionByName(improved))
        frontier = improved


def _tight_edges(edges: DataFrame, dist: DataFrame) -> DataFrame:
    """Edges (s, u -> v) on some shortest path from s."""
    e = bounded_broadcast(_tenths(edges))
    du = dist.select("s", F.col("v").alias("u"), F.col("d").alias("du"))
    dv = dist.select("s", "v", F.col("d").alias("dv"))
    return (du.join(e, du["u"] == e["src"]).select("s", "u", F.col("dst").alias("v"),
                                                   (F.col("du") + F.col("w")).alias("dd"))
            .join(dv, ["s", "v"]).where(F.col("dd") == F.col("dv")).select("s", "u", "v"))


def _levels(tight: DataFrame, sources: DataFrame) -> DataFrame:
    """level(s, v) = hops of the longest tight path from s to v (s has level 0)."""
    lvl = _pin(sources.select(F.col("hub").alias("s"), F.col("hub").alias("v"),
                              F.lit(0).alias("level")))
    frontier = lvl
    k = 0
    while True:
        k += 1
        nxt = (frontier.select("s", F.col("v").alias("u"))
               .join(tight, ["s", "u"]).select("s", "v").distinct())
        nxt = _pin(nxt.withColumn("level", F.lit(k)))
        if nxt.limit(1).count() == 0:
            return lvl
        lvl = _pin(lvl.join(nxt.select("s", "v"), ["s", "v"], "left_anti").unionByName(nxt))
        frontier = nxt


def betweenness(edges: DataFrame, sources: DataFrame | None = None,
                scale: float | None = None) -> DataFrame:
    """Betweenness of every node; from all nodes as sources unless ``sources`` is given.

    With a subset of k sources the sums are multiplied by ``scale`` (n / k for
    the unbiased estimate). Normalised by (n - 1)(n - 2) when n > 2.
    """
    all_nodes = _pin(nodes(edges))
    n = all_nodes.count()
    src = all_nodes if sources is None else sources
    dist = shortest_distances(edges, src)
    tight = _pin(_tight_edges(edges, dist))
    level = _levels(tight, src)
    max_level = level.agg(F.max("level")).first()[0] or 0

    # sigma: forward, one level at a time (every tight predecessor has a lower level)
    sigma = _pin(src.select(F.col("hub").alias("s"), F.col("hub").alias("v"),
                            F.lit(1.0).alias("sigma")))
    tight_lv = _pin(tight.join(level.withColumnRenamed("level", "lv"), ["s", "v"]))
    for k in range(1, max_level + 1):
        step = (tight_lv.where(F.col("lv") == k)
                .join(sigma.select("s", F.col("v").alias("u"), F.col("sigma").alias("su")),
                      ["s", "u"])
                .groupBy("s", "v").agg(F.sum("su").alias("sigma")))
        sigma = _pin(sigma.unionByName(step))

    # delta: backward from the deepest level
    info = _pin(level.join(sigma, ["s", "v"]))
    delta = _pin(info.select("s", "v", "level", F.lit(0.0).alias("delta")))
    for k in range(max_level, 0, -1):
        layer = delta.where(F.col("level") == k).join(info.select("s", "v", "sigma"), ["s", "v"])
        contrib = (tight.join(layer.select("s", "v", F.col("sigma").alias("sv"),
                                           F.col("delta").alias("dv")), ["s", "v"])
                   .join(info.select("s", F.col("v").alias("u"), F.col("sigma").alias("su")),
                         ["s", "u"])
                   .select("s", F.col("u").alias("v"),
                           (F.col("su") / F.col("sv") * (F.lit(1.0) + F.col("dv"))).alias("c"))
                   .groupBy("s", "v").agg(F.sum("c").alias("c")))
        delta = _pin(delta.join(contrib, ["s", "v"], "left")
                     .select("s", "v", "level",
                             (F.col("delta") + F.coalesce(F.col("c"), F.lit(0.0))).alias("delta")))

    factor = 1.0 if scale is None else float(scale)
    if n > 2:
        factor = factor / ((n - 1) * (n - 2))
    per_node = (delta.where(F.col("s") != F.col("v")).groupBy(F.col("v").alias("hub"))
                .agg(F.sum("delta").alias("_b")))
    return (all_nodes.join(per_node, "hub", "left")
            .select("hub", (F.coalesce(F.col("_b"), F.lit(0.0)) * F.lit(factor))
                    .alias("betweenness")))


def sample_sources(edges: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """k distinct nodes drawn uniformly (hash order of the node under ``seed``)."""
    all_nodes = nodes(edges)
    ranked = all_nodes.withColumn("_h", F.xxhash64(F.lit(seed), F.col("hub")))
    return ranked.orderBy("_h", "hub").limit(k).select("hub")


def betweenness_sampled(edges: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Unbiased estimate of betweenness from k sampled sources (exact when k = n)."""
    n = nodes(edges).count()
    k = max(1, min(int(k), n))
    return betweenness(edges, sample_sources(edges, k, seed), scale=n / k)


def pagerank(edges: DataFrame, damping: float = 0.85, max_iter: int = 100,
             tol: float = 1.0e-6) -> DataFrame:
    """Volume-weighted PageRank; uniform start, stop when the L1 change < n * tol.

    If the iteration has not converged after ``max_iter`` rounds every node gets 1/n.
    """
    all_nodes = _pin(nodes(edges))
    n = all_nodes.count()
    if n == 0:
        return all_nodes.withColumn("pagerank", F.lit(0.0))
    out_vol = edges.groupBy("src").agg(F.sum("volume").alias("_out"))
    share = _pin(edges.join(out_vol, "src")
                 .select("src", "dst", (F.col("volume") / F.col("_out")).alias("p")))
    share = bounded_broadcast(share)
    sinks = _pin(all_nodes.join(out_vol.withColumnRenamed("src", "hub"), "hub", "left_anti"))
    rank = _pin(all_nodes.withColumn("pr", F.lit(1.0 / n)))
    for _ in range(max_iter):
        dangling = rank.join(sinks, "hub").agg(F.coalesce(F.sum("pr"), F.lit(0.0))).first()[0]
        moved = (rank.join(share, rank["hub"] == share["src"])
                 .groupBy(F.col("dst").alias("hub")).agg(F.sum(F.col("pr") * F.col("p")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = _pin(all_nodes.join(moved, "hub", "left")
                   .select("hub", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)))
                           .alias("pr")))
        change = (new.join(rank.withColumnRenamed("pr", "_old"), "hub")
                  .agg(F.sum(F.abs(F.col("pr") - F.col("_old")))).first()[0])
        rank = new
        if change < n * tol:
            return rank.withColumnRenamed("pr", "pagerank")
    return all_nodes.withColumn("pagerank", F.lit(1.0 / n))


def hub_table(edges: DataFrame, betweenness_df: DataFrame, pagerank_df: DataFrame) -> DataFrame:
    """Per node: betweenness and PageRank rounded to 4 decimals, degree counts."""
    return (nodes(edges).join(betweenness_df, "hub", "left").join(pagerank_df, "hub", "left")
            .join(degrees(edges), "hub", "left")
            .select("hub", F.round(F.coalesce(F.col("betweenness"), F.lit(0.0)), 4)
                    .alias("betweenness_centrality"),
                    F.round(F.coalesce(F.col("pagerank"), F.lit(0.0)), 4).alias("pagerank_score"),
                    "inbound_connections", "outbound_connections", "total_corridors"))


def sampling_error_bound(n: int, k: int, confidence: float = 0.95) -> float:
    """Hoeffding bound on |estimate - exact| for k sampled sources (probability ``confidence``)."""
    return (n / (n - 1)) * math.sqrt(math.log(2.0 / (1.0 - confidence)) / (2.0 * k))


# Reference SQL (DuckDB dialect): the edge list and the degree table.

ROUTE_GRAPH_EDGES_SQL = ("WITH rp AS (" + _ROUTES_SQL + ")\n"
                         "SELECT orig_code AS src, dest_code AS dst, CAST(total_flights AS DOUBLE) AS volume, "
                         "GREATEST(0.1, avg_arr_delay) AS weight FROM rp")

AIRPORT_DEGREE_SQL = ("WITH e AS (" + ROUTE_GRAPH_EDGES_SQL + "),\n"
                      "n AS (SELECT src AS hub FROM e UNION SELECT dst FROM e)\n"
                      "SELECT hub, CAST((SELECT COUNT(*) FROM e WHERE dst = hub) AS INTEGER) AS inbound_connections, "
                      "CAST((SELECT COUNT(*) FROM e WHERE src = hub) AS INTEGER) AS outbound_connections, "
                      "CAST((SELECT COUNT(*) FROM e WHERE dst = hub) + (SELECT COUNT(*) FROM e WHERE src = hub) AS INTEGER) "
                      "AS total_corridors FROM n")
