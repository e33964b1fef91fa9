"""Carrier delays after allowing for the routes and hours that each carrier flies.

The arrival delay of a leg is explained as a constant plus effects of its carrier,
route and hour, fitted by least squares with a penalty on the effects. Every leg has
one route, so the many route effects can be eliminated from the equations, one route
at a time, in a distributed aggregation. What is left is one equation for each carrier
and hour, a few dozen, whose coefficients alone are read to solve them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["origin_code", "dest_code"]
CONSTANT = "constant"


def carrier_effects(legs: DataFrame, penalty: float) -> dict[str, float]:
    """Effect in minutes of each carrier on the arrival delay. ``legs`` has a column hour."""
    cells = legs.groupBy(*ROUTE, "airline_code", "hour").agg(F.count(F.lit(1)).alias("legs"), F.sum("arr_delay_min").alias("minutes"))
    terms = F.array(F.lit(CONSTANT), F.concat(F.lit("carrier "), "airline_code"), F.concat(F.lit("hour "), "hour"))
    cells = cells.withColumn("terms", terms).checkpoint()
    # Equations over constant, carriers and hours as if there were no routes.
    pairs = (cells.select("legs", F.explode("terms").alias("a"), "terms").select("legs", "a", F.explode("terms").alias("b"))
             .groupBy("a", "b").agg(F.sum("legs").cast("double").alias("value")))
    sums = cells.select("minutes", F.explode("terms").alias("a")).groupBy("a").agg(F.sum("minutes").cast("double").alias("value"))
    # What eliminating a route's effect takes away from them.
    by_route = cells.select(*ROUTE, "legs", "minutes", F.explode("terms").alias("a")).groupBy(*ROUTE, "a").agg(F.sum("legs").alias("legs"), F.sum("minutes").alias("minutes"))
    of_route = by_route.groupBy(*ROUTE).agg(F.collect_list(F.struct("a", "legs")).alias("held"),
                                            *[F.sum(F.when(F.col("a") == CONSTANT, F.col(x))).alias(f"route_{x}") for x in ("legs", "minutes")])
    weight = F.col("x.legs") / (F.col("route_legs") + F.lit(penalty))
    held = of_route.select("held", "route_legs", "route_minutes", F.explode("held").alias("x"))
    taken = (held.select(F.col("x.a").alias("a"), weight.alias("weight"), F.explode("held").alias("y"))
             .groupBy("a", F.col("y.a").alias("b")).agg((-F.sum(F.col("weight") * F.col("y.legs"))).alias("value")))
    taken_sums = held.groupBy(F.col("x.a").alias("a")).agg((-F.sum(weight * F.col("route_minutes"))).alias("value"))
    right = F.lit(None).cast("string").alias("b")
    rows = pairs.unionByName(taken).unionByName(sums.select("a", right, "value")).unionByName(taken_sums.select("a", right, "value")).collect()

    places = {name: i for i, name in enumerate(sorted({r["a"] for r in rows}))}
    if not places:
        return {}
    left, target = np.zeros((len(places), len(places))), np.zeros(len(places))
    for a, b, value in rows:
        if b is None:
            target[places[a]] += value
        else:
            left[places[a], places[b]] += value
    left += np.diag([0.0 if name == CONSTANT else penalty for name in places])
    solved = np.linalg.solve(left, target)
    return {name.removeprefix("carrier "): float(solved[i]) for name, i in places.items() if name.startswith("carrier ")}


def adjusted_carrier_ranking(legs: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Carriers by the arrival delay they would have if all flew the same routes and hours.

    ``penalty`` draws effects seen on few legs toward 0. Weighted by flights, the
    adjusted and the plain delays have the same mean.
    """
    legs = legs.where("cancelled = 0")
    effects = legs.sparkSession.createDataFrame(list(carrier_effects(legs, penalty).items()), "airline_code string, effect double")
    everyone = Window.partitionBy()
    flights = F.sum("flights").over(everyone)
    adjusted = F.sum("minutes").over(everyone) / flights + F.col("effect") - F.sum(F.col("effect") * F.col("flights")).over(everyone) / flights
    return (legs.groupBy("airline_code").agg(F.count(F.lit(1)).alias("flights"), F.sum("arr_delay_min").alias("minutes")).join(F.broadcast(effects), "airline_code")
            .select("airline_code", "flights", (F.col("minutes") / F.col("flights")).alias("avg_arr_delay"), adjusted.alias("adjusted_avg_delay"))
            .withColumn("adjusted_rank", F.rank().over(Window.orderBy("adjusted_avg_delay"))))
