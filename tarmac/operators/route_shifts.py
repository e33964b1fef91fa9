"""When a route became lastingly more or less punctual.

Legs are counted per route and day first. A route is then a short series, one entry for
each day with flights, which one task splits into periods by dynamic programming.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shuffle_partitions

ROUTE = ["origin_code", "dest_code"]
#: Costs that differ by less than this count as equal.
TIE = 1e-6


def least_cost_starts(flights: np.ndarray, late: np.ndarray, least_days: int) -> list[int]:
    """Where the periods of the cheapest split start, as positions in a series of days.

    A period costs the squared deviation of its legs from its late share, plus twice the
    variance of the whole series times the logarithm of all legs. Of equally cheap splits,
    the one with fewest periods counts, then the one whose first differing period starts earliest.
    """
    days = len(flights)
    if days < 2 * least_days:
        return [0]
    n, k = np.concatenate([[0], np.cumsum(flights)]), np.concatenate([[0], np.cumsum(late)])
    share = k[-1] / n[-1]
    charge = 2 * share * (1 - share) * np.log(n[-1])

    def cost(start: int, ends: slice) -> np.ndarray:
        legs, delayed = n[ends] - n[start], k[ends] - k[start]
        return delayed * (legs - delayed) / legs + charge

    # cheapest[i]: the days from i on, in any number of periods; fixed[p][i]: in p + 1 periods.
    cheapest, whole = np.full(days + 1, np.inf), np.full(days + 1, np.inf)
    cheapest[days] = 0
    for start in range(days - least_days, -1, -1):
        cheapest[start] = (cost(start, slice(start + least_days, None)) + cheapest[start + least_days:]).min()
        whole[start] = cost(start, slice(days, None))[0]
    fixed, budget = [whole], cheapest[0] + TIE
    while fixed[-1][0] > budget:
        longer = np.full(days + 1, np.inf)
        for start in range(days - least_days * (len(fixed) + 1), -1, -1):
            longer[start] = (cost(start, slice(start + least_days, None)) + fixed[-1][start + least_days:]).min()
        fixed.append(longer)
    starts = [0]
    for rest in reversed(fixed[:-1]):
        start = starts[-1]
        costs = cost(start, slice(start + least_days, None))
        totals = costs + rest[start + least_days:]
        chosen = int(np.argmax(totals <= max(budget, totals.min())))
        budget -= costs[chosen]
        starts.append(start + least_days + chosen)
    return starts


def route_delay_shifts(legs: DataFrame, late: int = 15, least_days: int = 7) -> DataFrame:
    """Periods of steady punctuality per directed route, from completed legs that have a date.

    A leg is late if it arrived more than ``late`` minutes late. A period holds at
    least ``least_days`` days with legs; a route with fewer is one period.
    """
    daily = (legs.where((F.col("cancelled") == 0) & F.col("date_id").isNotNull()).groupBy(*ROUTE, "date_id")
             .agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arr_delay_min") > late).alias("late")))

    @F.pandas_udf("array<int>")
    def starts(flights: pd.Series, delayed: pd.Series) -> pd.Series:
        return pd.Series([least_cost_starts(n, k, least_days) for n, k in zip(flights, delayed)])

    # The counts are few bytes but long to work on: a fixed number of partitions keeps them spread.
    routes = (daily.repartition(shuffle_partitions(legs.sparkSession), *ROUTE).groupBy(*ROUTE)
              .agg(F.sort_array(F.collect_list(F.struct("date_id", "flights", "late"))).alias("days"))
              .withColumn("starts", starts("days.flights", "days.late")))
    periods = (routes.select(*ROUTE, "starts", F.posexplode("days").alias("place", "day"))
               .groupBy(*ROUTE, F.expr("size(filter(starts, x -> x <= place))").alias("period"))
               .agg(F.min("day.date_id").alias("first"), F.max("day.date_id").alias("last"), F.sum("day.flights").alias("flights"), F.sum("day.late").alias("late"))
               .withColumn("late_share", F.col("late") / F.col("flights")))
    change = F.col("late_share") - F.lag("late_share").over(Window.partitionBy(*ROUTE).orderBy("period"))
    return periods.select(*ROUTE, "period", *[F.to_date(F.col(x).cast("string"), "yyyyMMdd").alias(f"{x}_date") for x in ("first", "last")],
                          "flights", "late_share", change.alias("late_share_change"))
