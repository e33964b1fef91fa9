"""Journeys, lasting delay changes, adjusted carrier delays and airport communities against plain versions."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from tarmac.operators import adjusted, communities, route_shifts
from tarmac.plans import jobs as J


def test_missed_connections_read_the_flights_once(spark, small_dir):
    found = J.missed_connections(spark, small_dir)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1


def plain_arrivals(flights):
    """Earliest arrival and fewest flights by pair, from all journeys of up to len(flights) flights."""
    best = {}
    reached = {(f[0], f[1], f[3]) for f in flights}
    for number in range(1, len(flights) + 1):
        for start, end, arrival in reached:
            if start != end and arrival < best.get((start, end), (math.inf,))[0]:
                best[start, end] = (arrival, number)
        reached = {(start, g[1], g[3]) for start, end, arrival in reached for g in flights if g[0] == end and g[2] >= arrival + 30}
    return best


def cost_of(starts, flights, late):
    n, share = sum(flights), sum(late) / sum(flights)
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(flights)]):
        legs, p = sum(flights[a:b]), sum(late[a:b]) / sum(flights[a:b])
        total += legs * p * (1 - p) + 2 * share * (1 - share) * math.log(n)
    return total


@pytest.mark.parametrize("seed", range(40))
def test_periods_against_every_split(seed):
    rng = random.Random(seed)
    days, least = rng.randrange(1, 13), 2
    flights = [rng.randrange(1, 30) for _ in range(days)]
    shares = [rng.choice([0, 0.1, 0.9]) for _ in range(3)]
    late = [round(n * shares[3 * i // days]) for i, n in enumerate(flights)]
    splits = [[0, *more] for k in range(days) for more in combinations(range(1, days), k)]
    splits = [s for s in splits if len(s) == 1 or all(b - a >= least for a, b in zip(s, [*s[1:], days]))]
    cheapest = min(cost_of(s, flights, late) for s in splits)
    expected = min((len(s), s) for s in splits if cost_of(s, flights, late) <= cheapest + 1e-6)[1]
    assert route_shifts.least_cost_starts(np.array(flights), np.array(late), least) == expected


def test_a_lasting_change_starts_a_period(spark):
    rows = [("A", "B", 20240101 + day, 0, 60 if day >= 10 and leg < 8 else 0) for day in range(20) for leg in range(10)]
    rows += [("A", "C", 20240101, 0, 16), ("A", "C", None, 0, 16), ("A", "C", 20240102, 1, 16), ("A", "C", 20240103, 0, 15)]
    legs = spark.createDataFrame(rows, "origin_code string, dest_code string, date_id int, cancelled int, arr_delay_min int")
    found = sorted((r["dest_code"], r["period"], str(r["first_date"]), str(r["last_date"]), r["flights"], r["late_share"], r["late_share_change"])
                   for r in route_shifts.route_delay_shifts(legs).collect())
    assert found == [("B", 1, "2024-01-01", "2024-01-10", 100, 0.0, None), ("B", 2, "2024-01-11", "2024-01-20", 100, 0.8, 0.8),
                     ("C", 1, "2024-01-01", "2024-01-03", 2, 0.5, None)]


def test_adjusted_delays_against_a_direct_solution(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["X", "X", "Y", "Z"]), rng.choice("AB"), rng.choice("CDE"), rng.randrange(6, 10), rng.randrange(-10, 90), 0) for _ in range(600)]
    rows = [(c, o, d, h, y + 40 * (c == "X") * (o == "A"), x) for c, o, d, h, y, x in rows]
    legs = spark.createDataFrame([*rows, ("X", "A", "C", 6, 9000, 1)], "airline_code string, origin_code string, dest_code string, hour int, arr_delay_min int, cancelled int")
    names = sorted({x for c, o, d, h, _, _ in rows for x in (c, o + d, str(h))})
    design = np.array([[1.0] + [float(x in (c, o + d, str(h))) for x in names] for c, o, d, h, _, _ in rows])
    delays = np.array([r[4] for r in rows], dtype=float)
    effects = dict(zip(names, np.linalg.solve(design.T @ design + np.diag([0.0] + [100.0] * len(names)), design.T @ delays)[1:]))
    middle = sum(effects[r[0]] for r in rows) / len(rows)
    found = {r["airline_code"]: r for r in adjusted.adjusted_carrier_ranking(legs).collect()}
    assert {c: r["adjusted_avg_delay"] for c, r in found.items()} == pytest.approx({c: delays.mean() + effects[c] - middle for c in "XYZ"})
    assert sum(r["flights"] * r["adjusted_avg_delay"] for r in found.values()) == pytest.approx(delays.sum())
    assert [r["adjusted_rank"] for r in sorted(found.values(), key=lambda r: r["adjusted_avg_delay"])] == [1, 2, 3]
    assert adjusted.adjusted_carrier_ranking(legs.limit(0)).count() == 0


def modularity(grouping, pairs):
    """Of a list of sets of airports; ``pairs`` maps two airports to the flights between them."""
    total = sum(pairs.values())
    strength = {a: sum(w for pair, w in pairs.items() if a in pair) for group in grouping for a in group}
    return sum(sum(w for pair, w in pairs.items() if set(pair) <= group) / total - (sum(strength[a] for a in group) / (2 * total)) ** 2 for group in grouping)


def check_communities(edges, found):
    pairs = {}
    for src, dst, volume in edges:
        if src != dst:
            pair = tuple(sorted((src, dst)))
            pairs[pair] = pairs.get(pair, 0) + volume
    groups = {}
    for r in found:
        groups.setdefault(r["community"], set()).add(r["airport_code"])
    assert all(name == min(group) for name, group in groups.items())
    assert all(r["community_size"] == len(groups[r["community"]]) for r in found)
    grouping = list(groups.values())
    reached = modularity(grouping, pairs)
    assert {round(r["modularity"], 9) for r in found} == {round(reached, 9)}
    for one, other in combinations(range(len(grouping)), 2):
        rest = [g for i, g in enumerate(grouping) if i not in (one, other)]
        assert modularity([*rest, grouping[one] | grouping[other]], pairs) <= reached + 1e-6
    for one, group in enumerate(grouping):
        for airport in group:
            for other in [*range(len(grouping)), None]:
                if other != one:
                    changed = [g - {airport} | ({airport} if i == other else set()) for i, g in enumerate(grouping)] + ([{airport}] if other is None else [])
                    assert modularity(changed, pairs) <= reached + 1e-6
    return grouping


def test_communities_cannot_be_improved(spark):
    rng = random.Random(3)
    edges = [(a, b, float(rng.randrange(1, 5) + 20 * (ord(a) % 3 == ord(b) % 3))) for a in "ABCDEFGHIJKL" for b in "ABCDEFGHIJKL" if rng.random() < 0.5]
    found = communities.route_graph_communities(spark.createDataFrame(edges, "src string, dst string, volume double")).collect()
    assert sorted(map(sorted, check_communities(edges, found))) == [list("ADGJ"), list("BEHK"), list("CFIL")]


def test_airport_with_flights_only_to_itself(spark):
    found = communities.route_graph_communities(spark.createDataFrame([("A", "A", 3.0)], "src string, dst string, volume double")).collect()
    assert [tuple(r) for r in found] == [("A", "A", 1, 0.0)]


def test_communities_of_the_stored_routes(spark, small_dir):
    edges = [(r["src"], r["dst"], r["volume"]) for r in J.route_graph_edges(spark, small_dir).collect()]
    assert len(check_communities(edges, J.route_graph_communities(spark, small_dir).collect())) > 1
