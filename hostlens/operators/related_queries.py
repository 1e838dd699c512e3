"""Queries that lead to largely the same hosts, found by a set-similarity join.

Two queries with much in common share a host among the rarest of each. So
only a query's first hosts in order of rarity (its prefix) are used to find candidates, and
the most clicked hosts, which nearly every query reaches, hardly ever are.

There can be far more candidates than related queries, so they are never stored or moved. The queries are dealt into groups,
and one task looks at two groups at a time. What is moved is each query's list of hosts, once for every group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.ordering import with_position
from hostlens.workspace import new_run

#: Links of queries to hosts in a group, and how many groups there are at least, so that all cores have work.
GROUP_LINKS, MIN_GROUPS = 2_000_000, 8
#: Candidates looked at together, and bytes for the digests of all host lists of a task.
CANDIDATES, DIGEST_BYTES = 1 << 20, 1 << 26


def related_queries(clicks: DataFrame, min_shared: int = 2, min_percent: int = 30) -> DataFrame:
    """Pairs ``(query_a, query_b, shared_hosts, similarity)`` of ``clicks (query, host)``, each once.

    ``similarity`` is the number of hosts that both queries reach divided by those that either does. Pairs with fewer
    than ``min_shared`` common hosts or under ``min_percent`` are left out. ``query_a`` is the smaller query. How often a
    query reaches a host doesn't matter; rows without a query or host take no part.
    """
    run = new_run(clicks.sparkSession, "related-queries")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(run.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(run.path(name))

    links = stored(clicks.where("query is not null and host is not null").select("query", "host").distinct(), "links")
    # A rare host comes first. Its place in this order stands for it from here on.
    rarity = links.groupBy("host").agg(F.count("*").alias("queries"))
    places = with_position(rarity, [F.col("queries"), F.col("host")], "place", run.path("hosts")).select("host", "place")
    sets = links.join(places, "host").groupBy("query").agg(F.array_sort(F.collect_list("place")).alias("hosts"))
    sets = stored(sets.where(F.size("hosts") >= min_shared).withColumn("id", F.monotonically_increasing_id()), "sets")

    groups = max(MIN_GROUPS, -(-links.count() // GROUP_LINKS))
    own, other = F.pmod(F.xxhash64("id"), F.lit(groups)).alias("own"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
    dealt = sets.select("id", "hosts", own, other).select("id", "hosts", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = (rows["own"] == rows["low"]).to_numpy()
        second = (rows["own"] == rows["high"]).to_numpy()
        a, b, shared, either = similar_sets(list(rows["hosts"]), first, second, min_shared, min_percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[a], "b": ids[b], "shared_hosts": shared, "either": either})

    cells = dealt.repartition(groups * (groups + 1) // 2, "low", "high").groupBy("low", "high")
    pairs = stored(cells.applyInPandas(compare, "a long, b long, shared_hosts long, either long"), "pairs")
    named = pairs.join(sets.select(F.col("id").alias("a"), F.col("query").alias("one")), "a")
    named = named.join(sets.select(F.col("id").alias("b"), F.col("query").alias("other")), "b")
    return named.select(
        F.least("one", "other").alias("query_a"),
        F.greatest("one", "other").alias("query_b"),
        "shared_hosts",
        (F.col("shared_hosts") / F.col("either")).alias("similarity"),
    )


def similar_sets(
    sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, min_shared: int, min_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a ``first`` and a ``second`` set that have enough in common: their numbers, and how many members both and either have.

    Each set is an ascending array without repeats. A pair whose sets are both first and second is returned once.
    """
    found = [np.zeros((0, 4), np.int64)]
    size = np.array([len(s) for s in sets], np.int64)
    digests = _parity_digests(sets, size)
    for a, b in _candidates(sets, size, first, second, min_shared, min_percent):
        # Members of only one set account for every bit in which the digests differ.
        most = (size[a] + size[b] - np.bitwise_count(digests[a] ^ digests[b]).sum(axis=1, dtype=np.int64)) // 2
        likely = _enough(most, size[a] + size[b], min_shared, min_percent)
        a, b = a[likely], b[likely]
        shared = np.array([np.intersect1d(sets[i], sets[j], assume_unique=True).size for i, j in zip(a, b)], np.int64)
        right = _enough(shared, size[a] + size[b], min_shared, min_percent)
        found.append(np.column_stack([a, b, shared, size[a] + size[b] - shared])[right])
    a, b, shared, either = np.unique(np.concatenate(found), axis=0).T
    return a, b, shared, either


def _enough(shared: np.ndarray, sizes: np.ndarray, min_shared: int, min_percent: int) -> np.ndarray:
    return (shared >= min_shared) & (100 * shared >= min_percent * (sizes - shared))


def _parity_digests(sets: list[np.ndarray], size: np.ndarray) -> np.ndarray:
    """Per set a row of bits, each telling whether an odd number of members fall on it."""
    wanted = 8 * np.quantile(size, 0.9) if len(size) else 1
    room = DIGEST_BYTES * 8 / max(1, len(size))
    bits = int(np.clip(np.log2(max(1, min(wanted, room))), 6, 13))
    digests = np.zeros((len(sets), (1 << bits) // 64), np.uint64)
    for row, members in zip(digests, sets):
        at = (members.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
        np.bitwise_xor.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return digests


def _candidates(
    sets: list[np.ndarray], size: np.ndarray, first: np.ndarray, second: np.ndarray, min_shared: int, min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs that share a member of both prefixes and may have enough in common, in bounded portions; some come twice."""
    prefix = np.maximum(0, size - np.maximum(min_shared, -(-size * min_percent // 100)) + 1)

    def members(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.flatnonzero(chosen & (prefix > 0))
        n = prefix[rows]
        values = np.concatenate([np.zeros(0, np.int64), *[sets[i][: prefix[i]] for i in rows]])
        # Members from this one on, itself included.
        behind = np.repeat(size[rows] + np.cumsum(n) - n, n) - np.arange(n.sum())
        return values, np.repeat(rows, n), behind

    value_a, row_a, behind_a = members(first)
    value_b, row_b, behind_b = members(second)
    order = np.argsort(value_b, kind="stable")
    value_b, row_b, behind_b = value_b[order], row_b[order], behind_b[order]
    start = np.searchsorted(value_b, value_a, "left")
    matches = np.searchsorted(value_b, value_a, "right") - start
    upto = np.cumsum(matches)
    done = 0
    while done < len(matches):
        before = upto[done - 1] if done else 0
        end = max(done + 1, int(np.searchsorted(upto, before + CANDIDATES, "right")))
        n = matches[done:end]
        i = np.repeat(np.arange(done, end), n)
        j = np.arange(n.sum()) + np.repeat(start[done:end] - (np.cumsum(n) - n), n)
        # The members from a shared one on are the most that a pair can have in common.
        most = np.minimum(behind_a[i], behind_b[j])
        a, b = row_a[i], row_b[j]
        ok = _enough(most, size[a] + size[b], min_shared, min_percent) & ((a < b) | ~(first[b] & second[a])) & (a != b)
        pairs = np.unique(a[ok] * len(sets) + b[ok])
        for part in range(0, len(pairs), CANDIDATES // 16):
            yield np.divmod(pairs[part : part + CANDIDATES // 16], len(sets))
        done = end


def query_opportunities(counts: DataFrame, top: int = 20) -> DataFrame:
    """Up to ``top`` queries per host that don't bring it clicks yet but probably could.

    ``counts (host, query, clicks)`` has one row per pair. A query is proposed when queries that bring the host clicks lead to
    largely the same hosts as it does. Columns: host, pos, query, likelihood (that at least one of those is right, taking each
    similarity as a chance), evidence (how many there are), closest_query, query_clicks (clicks of the proposed query
    on all hosts). The order is by likelihood times clicks.
    """
    pairs = related_queries(counts)
    both = F.array(*[F.struct(F.col(x).alias("query"), F.col(y).alias("near"), "similarity") for x, y in (("query_a", "query_b"), ("query_b", "query_a"))])
    ways = pairs.select(F.inline(both))
    known = counts.where("host is not null and query is not null").select("host", "query")
    wrong = F.sum(F.log1p(-F.least("similarity", F.lit(0.999))))
    proposed = known.join(ways, "query").groupBy("host", F.col("near").alias("proposal")).agg(
        (1 - F.exp(wrong)).alias("likelihood"),
        F.count("*").alias("evidence"),
        F.max(F.struct("similarity", "query")).alias("closest"),
    )
    new = proposed.withColumnRenamed("proposal", "query").join(known, ["host", "query"], "left_anti")
    totals = counts.groupBy("query").agg(F.sum("clicks").alias("query_clicks"))
    order = Window.partitionBy("host").orderBy(F.desc(F.col("likelihood") * F.col("query_clicks")), "query")
    ranked = new.join(totals, "query").withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= top)
    return ranked.select("host", "pos", "query", "likelihood", "evidence", F.col("closest.query").alias("closest_query"), "query_clicks")
