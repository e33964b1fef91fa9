"""Route graph: edges and degrees against SQL, centralities against plain Python."""

from __future__ import annotations

import heapq
import random

import pytest

from tarmac.operators import graph as G
from tarmac.plans import jobs as J

from oracle import assert_same_rows, duck_rows


def brandes(edges):
    """Exact directed weighted betweenness (weights in integer tenths), normalised."""
    adj = {}
    nodes = set()
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
        nodes.update((s, d))
    bc = dict.fromkeys(nodes, 0.0)
    for s in nodes:
        dist, sigma, preds, order = {s: 0}, dict.fromkeys(nodes, 0.0), {v: [] for v in nodes}, []
        sigma[s] = 1.0
        heap, seen = [(0, s)], set()
        while heap:
            d, u = heapq.heappop(heap)
            if u in seen:
                continue
            seen.add(u)
            order.append(u)
            for v, w in adj.get(u, []):
                nd = d + w
                if v not in dist or nd < dist[v]:
                    dist[v] = nd
                    sigma[v] = sigma[u]
                    preds[v] = [u]
                    heapq.heappush(heap, (nd, v))
                elif nd == dist[v]:
                    sigma[v] += sigma[u]
                    preds[v].append(u)
        delta = dict.fromkeys(nodes, 0.0)
        for w in reversed(order):
            for u in preds[w]:
                delta[u] += sigma[u] / sigma[w] * (1 + delta[w])
            if w != s:
                bc[w] += delta[w]
    n = len(nodes)
    scale = 1.0 / ((n - 1) * (n - 2)) if n > 2 else 1.0
    return {v: b * scale for v, b in bc.items()}


def random_edges(seed=7, n=25, m=90):
    rng = random.Random(seed)
    out = {}
    while len(out) < m:
        a, b = rng.randrange(n), rng.randrange(n)
        if a != b:
            out[(f"A{a:02d}", f"A{b:02d}")] = rng.choice([0.1, 0.5, 1.0, 1.5, 2.0, 2.5])
    return [(s, d, w) for (s, d), w in out.items()]


def edge_frame(spark, edges):
    return spark.createDataFrame([(s, d, 1.0 + (hash((s, d)) % 5), w) for s, d, w in edges],
                                 "src string, dst string, volume double, weight double")


def test_betweenness_matches_brandes(spark):
    edges = random_edges()
    got = {r["hub"]: r["betweenness"] for r in G.betweenness(edge_frame(spark, edges)).collect()}
    want = brandes([(s, d, round(w * 10)) for s, d, w in edges])
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


def test_sampled_with_all_sources_is_exact(spark):
    edges = random_edges(seed=3, n=12, m=40)
    df = edge_frame(spark, edges)
    exact = {r["hub"]: r["betweenness"] for r in G.betweenness(df).collect()}
    full = {r["hub"]: r["betweenness"] for r in G.betweenness_sampled(df, 12).collect()}
    for k in exact:
        assert full[k] == pytest.approx(exact[k], abs=1e-12)
    half = {r["hub"]: r["betweenness"] for r in G.betweenness_sampled(df, 6).collect()}
    assert set(half) == set(exact)


def test_pagerank_matches_power_iteration(spark):
    edges = random_edges(seed=11, n=15, m=40)
    df = edge_frame(spark, edges)
    got = {r["hub"]: r["pagerank"] for r in G.pagerank(df).collect()}
    rows = df.collect()
    nodes = sorted({r["src"] for r in rows} | {r["dst"] for r in rows})
    n = len(nodes)
    out = {}
    for r in rows:
        out.setdefault(r["src"], []).append((r["dst"], r["volume"]))
    pr = dict.fromkeys(nodes, 1.0 / n)
    for _ in range(500):
        dangling = sum(pr[v] for v in nodes if v not in out)
        new = dict.fromkeys(nodes, (1 - 0.85) / n + 0.85 * dangling / n)
        for u, targets in out.items():
            tot = sum(v for _, v in targets)
            for d, v in targets:
                new[d] += 0.85 * pr[u] * v / tot
        pr = new
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
    for k in nodes:
        assert got[k] == pytest.approx(pr[k], rel=0.01)


@pytest.mark.parametrize("job,sql", [(J.route_graph_edges, G.ROUTE_GRAPH_EDGES_SQL),
                                     (J.airport_degree, G.AIRPORT_DEGREE_SQL)],
                         ids=["route_graph_edges", "airport_degree"])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert assert_same_rows(job(spark, small_dir), duck_rows(small_dir, sql)) > 0


def test_hub_table_on_tables(spark, small_dir):
    edges = J.route_graph_edges(spark, small_dir).collect()
    table = J.hub_centrality_table(spark, small_dir).collect()
    nodes = {r["src"] for r in edges} | {r["dst"] for r in edges}
    assert {r["hub"] for r in table} == nodes
    want = brandes([(r["src"], r["dst"], round(r["weight"] * 10)) for r in edges])
    for r in table:
        assert r["betweenness_centrality"] == pytest.approx(round(want[r["hub"]], 4), abs=1e-4)
        assert 0.0 <= r["betweenness_centrality"] <= 1.0


def test_sampled_estimate_within_bound(spark):
    edges = random_edges(seed=5, n=20, m=70)
    df = edge_frame(spark, edges)
    exact = {r["hub"]: r["betweenness"] for r in G.betweenness(df).collect()}
    k = 10
    est = {r["hub"]: r["betweenness"] for r in G.betweenness_sampled(df, k, seed=42).collect()}
    bound = G.sampling_error_bound(len(exact), k)
    misses = sum(abs(est[v] - exact[v]) > bound for v in exact)
    assert misses <= max(1, len(exact) // 10)
