"""Periods in which a query draws far more of the clicks than usual.

Each day of a query is normal or a burst. Normally its clicks are a fixed share of all clicks, in a
burst several times that share. Every day costs the more the less likely its clicks
are in its state, and starting a burst costs extra. The cheapest sequence of states is found by dynamic
programming over the days, for many queries at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs closer than this are equal: only rounding sets them apart.
SAME_COST = 1e-9


def burst_days(clicks: np.ndarray, totals: np.ndarray, factor: float) -> np.ndarray:
    """Which days are bursts, for rows of ``clicks`` (queries by days) and the ``totals`` of the days.

    Costs are taken relative to a normal day. Among sequences of the same cost one with the fewest burst days is taken.
    """
    days = len(totals)
    share = clicks.sum(axis=1, keepdims=True) / totals.sum()
    possible = (share[:, 0] * factor < 1) & (share[:, 0] > 0)
    share = np.where(possible[:, None], share, 0.5 / factor)
    extra = -clicks * math.log(factor) - (totals - clicks) * np.log((1 - factor * share) / (1 - share))
    start = math.log(days)

    def better(cost: np.ndarray, count: np.ndarray, than_cost: np.ndarray, than_count: np.ndarray) -> np.ndarray:
        same = np.abs(cost - than_cost) <= SAME_COST
        return np.where(same, count < than_count, cost < than_cost)

    # Cost and burst days of the best sequence that ends in a normal day or in a burst.
    normal, burst = np.zeros(len(clicks)), np.full(len(clicks), np.inf)
    normal_count, burst_count = np.zeros(len(clicks), int), np.zeros(len(clicks), int)
    from_burst = np.zeros((2, days, len(clicks)), bool)
    for day in range(days):
        to_normal = better(burst, burst_count, normal, normal_count)
        stay = better(burst, burst_count, normal + start, normal_count)
        from_burst[0, day], from_burst[1, day] = to_normal, stay
        next_normal = np.where(to_normal, burst, normal), np.where(to_normal, burst_count, normal_count)
        burst = np.where(stay, burst, normal + start) + extra[:, day]
        burst_count = np.where(stay, burst_count, normal_count) + 1
        normal, normal_count = next_normal
    state = better(burst, burst_count, normal, normal_count)
    found = np.zeros(clicks.shape, bool)
    for day in reversed(range(days)):
        found[:, day] = state
        state = np.where(state, from_burst[1, day], from_burst[0, day])
    return found & possible[:, None]


def query_bursts(clicks: DataFrame, factor: float = 3.0) -> DataFrame:
    """``(query, first_day, last_day, days, clicks)`` of every burst in ``clicks (query, log_day)``.

    A burst is an unbroken run of the days in the table, on which the query has ``factor`` times its usual share. Repeated
    rows count. Rows without a query or a day take no part; a query whose share leaves no room for a burst has none.
    """
    known = clicks.where("query is not null and log_day is not null")
    daily = known.groupBy("query", "log_day").agg(F.count("*").alias("n"))
    # One row for each day of the log.
    calendar = known.groupBy("log_day").agg(F.count("*").alias("n")).orderBy("log_day").collect()
    days, totals = [row["log_day"] for row in calendar], np.array([row["n"] for row in calendar], float)
    place = {day: i for i, day in enumerate(days)}
    # A burst saves at most log(factor) per click and costs log(days), so a query with fewer clicks has none.
    least = math.log(max(len(days), 1)) / math.log(factor) - SAME_COST
    by_query = daily.groupBy("query").agg(F.collect_list("log_day").alias("on"), F.collect_list("n").alias("n"), F.sum("n").alias("all"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), len(days)))
            for row, (on, n) in enumerate(zip(batch["on"], batch["n"])):
                counts[row, [place[day] for day in on]] = n
            found = np.pad(burst_days(counts, totals, factor), ((0, 0), (1, 1)))
            edges = np.diff(found.astype(np.int8), axis=1)
            (query, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            sums = np.pad(np.cumsum(counts, axis=1), ((0, 0), (1, 0)))
            yield pd.DataFrame(
                {
                    "query": batch["query"].to_numpy()[query],
                    "first_day": [days[i] for i in first],
                    "last_day": [days[i - 1] for i in end],
                    "days": end - first,
                    "clicks": (sums[query, end] - sums[query, first]).astype(np.int64),
                }
            )

    likely = by_query.where(F.col("all") >= least).select("query", "on", "n")
    return likely.mapInPandas(run, "query string, first_day date, last_day date, days long, clicks long")
