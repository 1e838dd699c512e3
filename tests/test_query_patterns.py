"""Related queries and click bursts against exhaustive searches."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hostlens.operators import related_queries as related
from hostlens.operators.bursts import burst_days, query_bursts
from hostlens.operators.related_queries import query_opportunities, related_queries


def test_related_queries_match_all_pairs(spark):
    draw = random.Random(9)
    rows = [(f"q{q}", f"h{min(int(draw.expovariate(0.15)), 60)}") for q in range(250) for _ in range(draw.randint(1, 12))]
    rows += [("everything", f"h{h}") for h in range(61)] + [("", "h1"), ("", ""), ("x", ""), ("x", "h1"), (None, "h1"), ("q1", None)]
    sets = defaultdict(set)
    for query, host in rows:
        if query is not None and host is not None:
            sets[query].add(host)
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared >= 2 and 10 * shared >= 3 * either:
            want[a, b] = (shared, shared / either)
    found = related_queries(spark.createDataFrame(rows, "query string, host string")).collect()
    assert {(r.query_a, r.query_b): (r.shared_hosts, r.similarity) for r in found} == want
    assert len(found) == len(want) > 100


def test_candidates_are_compared_in_bounded_portions(monkeypatch):
    monkeypatch.setattr(related, "CANDIDATES", 64)
    monkeypatch.setattr(related, "DIGEST_BYTES", 4096)
    draw = np.random.default_rng(3)
    topics = [draw.choice(4000, 150, replace=False) for _ in range(8)]
    sets = [np.unique(np.concatenate([draw.choice(topics[i % 8], n), draw.choice(4000, n // 8)])) for i, n in enumerate(draw.integers(1, 250, 160))]
    first = np.arange(160) < 100
    portions = list(related._candidates(sets, np.array([len(s) for s in sets]), first, ~first, 2, 30))
    assert len(portions) > 100 and max(len(a) for a, _ in portions) <= 64
    for one, other in ((first, ~first), (first | True, first | True)):
        want = set()
        for i, j in itertools.combinations(range(160), 2):
            shared, either = len(np.intersect1d(sets[i], sets[j])), len(np.union1d(sets[i], sets[j]))
            if one[i] and other[j] and shared >= 2 and 10 * shared >= 3 * either:
                want.add((i, j, shared, either))
        found = [tuple(map(int, row)) for row in zip(*related.similar_sets(sets, one, other, 2, 30))]
        assert set(found) == want and len(found) == len(want) > 50


def cost_of(states, clicks, totals):
    """Cost of a sequence of states as the model defines it."""
    p, cost, before = sum(clicks) / sum(totals), 0.0, 0
    for state, r, d in zip(states, clicks, totals):
        c = 3 * p if state else p
        cost -= r * math.log(c) + (d - r) * math.log(1 - c)
        cost += math.log(len(totals)) if state and not before else 0
        before = state
    return cost


def test_burst_days_are_the_cheapest_states():
    draw = random.Random(2)
    totals = np.array([draw.randint(60, 90) for _ in range(8)], float)
    clicks = np.array([[draw.choice([0, 0, 1, 2, 9, 20]) for _ in range(8)] for _ in range(60)] + [[0] * 8, [40] * 8], float)
    found = burst_days(clicks, totals, 3.0)
    seen = 0
    for row, got in zip(clicks, found):
        if row.sum() == 0 or 3 * row.sum() >= totals.sum():
            assert not got.any()
            continue
        costs = {s: cost_of(s, row, totals) for s in itertools.product([0, 1], repeat=8)}
        lowest = min(costs.values())
        fewest = min(sum(s) for s, cost in costs.items() if cost <= lowest + 1e-9)
        assert costs[tuple(got.astype(int))] == pytest.approx(lowest) and got.sum() == fewest
        seen += got.any()
    assert seen > 10


def test_planted_bursts_are_found(spark):
    start, draw = dt.date(2026, 8, 1), random.Random(1)
    rows = [(f"q{draw.randrange(40)}", start + dt.timedelta(days=draw.randrange(20))) for _ in range(8000)]
    rows += [("q7", start + dt.timedelta(days=d)) for d in (4, 5, 6) for _ in range(60)] + [("", start)] * 9 + [("rare", start)] * 2 + [(None, start), ("q1", None)]
    found = {r.query: tuple(r)[1:] for r in query_bursts(spark.createDataFrame(rows, "query string, log_day date")).collect()}
    count = Counter(rows)
    day = [start + dt.timedelta(days=d) for d in range(20)]
    assert found == {"q7": (day[4], day[6], 3, sum(count["q7", d] for d in day[4:7])), "": (start, start, 1, 9)}


def test_no_clicks_have_no_patterns(spark):
    none = spark.createDataFrame([], "query string, host string, log_day date")
    assert related_queries(none).count() == 0
    assert query_bursts(none).count() == 0


def test_hidden_queries_of_a_topic_are_proposed(spark):
    # Made-up topics: each has 8 hosts and 6 queries that reach most of them.
    draw, rows, hidden = random.Random(5), [], set()
    for topic in range(10):
        for host, query in itertools.product(range(8), range(6)):
            pair = (f"t{topic}-h{host}", f"t{topic}-q{query}")
            if draw.random() < 0.2:
                hidden.add(pair)
            else:
                rows.append((*pair, draw.randint(1, 9)))
    rows += [(f"t{topic}-h{host}", "everything", 50) for topic in range(10) for host in range(8)]
    found = query_opportunities(spark.createDataFrame(rows, "host string, query string, clicks long")).collect()
    proposed = {(r.host, r.query) for r in found}
    assert not proposed & {row[:2] for row in rows}
    assert len(proposed & hidden) >= 0.9 * len(hidden)
    assert len(proposed & hidden) >= 0.9 * len(proposed)
    assert all(0 < r.likelihood < 1 and r.closest_query != r.query for r in found)


def test_proposals_find_related_queries_once(spark, capsys):
    rows = [(f"h{host}", f"q{query}", 1) for host in range(6) for query in range(4) if host != query]
    query_opportunities(spark.createDataFrame(rows, "host string, query string, clicks long")).explain("simple")
    plan = capsys.readouterr().out
    assert sum("shared_hosts" in line or "either" in line for line in plan.splitlines() if "FileScan" in line) == 1
