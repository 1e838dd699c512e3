"""Hand-worked examples for sessions, query standings, host links and components. All inputs are made up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hostlens.operators.clicks import keyword_competition, query_click_trend
from hostlens.operators.components import connected_components
from hostlens.operators.host_links import backlinks, reciprocal_link_ratio
from hostlens.operators.sessions import reformulations, sessions


def at(minute):
    return dt.datetime(2026, 8, 1, 23, 0) + dt.timedelta(minutes=minute)


@pytest.fixture()
def user_clicks(spark):
    rows = [
        (1, at(0), "a"), (1, at(0), "a"), (1, at(30), "b"), (1, at(30), "A"), (1, at(61), "b"),
        (2, at(5), "a"), (2, at(10), "b"), (None, at(1), "a"), (3, None, "a"),
    ]
    return spark.createDataFrame(rows, "user_id long, click_time timestamp_ntz, query string")


def test_sessions(user_clicks):
    found = {(r.user_id, r.started_at): (r.ended_at, r.clicks, r.queries, r.reformulations, r.last_query) for r in sessions(user_clicks).collect()}
    assert found == {
        (1, at(0)): (at(30), 4, 3, 2, "b"),
        (1, at(61)): (at(61), 1, 1, 0, "b"),
        (2, at(5)): (at(10), 2, 2, 1, "b"),
    }


def test_reformulations(user_clicks):
    found = {tuple(r) for r in reformulations(user_clicks).collect()}
    assert found == {("a", "A", 1, 1), ("A", "b", 1, 1), ("a", "b", 1, 1)}


def test_query_click_trend(spark):
    day = lambda n: dt.date(2026, 8, n)
    rows = [(day(1), "q"), (day(8), "q"), (day(8), "q"), (day(8), "new"), (day(9), "q")]
    clicks = spark.createDataFrame([(d, "f", q, "http://a.example/", None) for d, q in rows], "log_day date, file_name string, query string, url string, click_time timestamp_ntz")
    found = {(r.query, r.log_day): (r.clicks, r.week_before, r.change) for r in query_click_trend(clicks).collect()}
    assert found == {
        ("q", day(1)): (1, None, None),
        ("q", day(8)): (2, 1, 1),
        ("new", day(8)): (1, 0, 1),
        ("q", day(9)): (1, None, None),
    }


def test_keyword_competition(spark):
    counts = spark.createDataFrame([("a", "q", 5), ("b", "q", 5), ("c", "q", 2), ("a", "alone", 1)], "host string, query string, clicks long")
    found = {(r.host, r.query): (r.query_clicks, r.place, r.rival, r.rival_clicks) for r in keyword_competition(counts).collect()}
    assert found == {
        ("a", "q"): (12, 1, "b", 5),
        ("b", "q"): (12, 1, "a", 5),
        ("c", "q"): (12, 3, "a", 5),
        ("a", "alone"): (1, 1, None, None),
    }


def test_links_between_hosts(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (1, 3), (3, 3), (4, 1), (1, 5)], "src long, dst long")
    hosts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "a"), (6, "idle"), (4, None)], "id long, host string")
    ratio = {r.host: (r.out_links, r.returned_links, r.ratio) for r in reciprocal_link_ratio(edges, hosts).collect()}
    assert ratio == {"a": (3, 2, 2 / 3), "b": (1, 1, 1.0), "c": (0, 0, None), "idle": (0, 0, None)}
    ranks = spark.createDataFrame([(i, 0.4 if i == 1 else 0.1) for i in range(1, 6)], "id long, rank double")
    links = {(r.host, r.from_host): (r.links, round(r.rank_passed, 9)) for r in backlinks(edges, hosts, ranks).collect()}
    assert links == {("b", "a"): (2, 0.2), ("a", "b"): (1, 0.1), ("c", "a"): (1, 0.1)}


def test_returned_links_of_odd_rows(spark):
    # Vertex 2 is there twice, vertex 3 belongs to two hosts, and one host has no vertex.
    mapped = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "a"), (None, "lost"), (4, None), (5, ""), (6, "A")]
    hosts = spark.createDataFrame(mapped, "id long, host string")
    lines = [(1, 2), (2, 1), (2, 1), (3, 2), (1, 3), (5, 1), (1, 5), (6, 1), (4, 1), (None, 1), (1, None), (9, 1)]
    edges = spark.createDataFrame(lines, "src long, dst long")
    links = Counter((a, b) for s, d in lines for i, a in mapped for j, b in mapped if None not in (s, d, a, b) and (s, d) == (i, j) and a != b)
    want = {}
    for host in {h for _, h in mapped if h is not None}:
        out = sum(n for (a, _), n in links.items() if a == host)
        back = sum(n for (a, b), n in links.items() if a == host and (b, a) in links)
        want[host] = (out, back, back / out if out else None)
    same_at_first = lambda host, seed: F.xxhash64(F.lit(seed), F.when(F.lit(seed > 0), host).otherwise(F.left(host, F.lit(0))))
    for found in (reciprocal_link_ratio(edges, hosts), reciprocal_link_ratio(edges, hosts, same_at_first)):
        assert sorted((r.host, tuple(r)[1:]) for r in found.collect()) == sorted(want.items())
    assert reciprocal_link_ratio(edges, hosts.limit(0)).count() == 0


def test_links_are_moved_without_host_names(spark):
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    plan = reciprocal_link_ratio(edges, spark.createDataFrame([(1, "a"), (2, "b")], "id long, host string"))._jdf.queryExecution().optimizedPlan()
    joined = [line for line in plan.toString().splitlines() if "from_host" in line and " AS from_host" in line]
    assert joined and all("xxhash64(" in line for line in joined)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(10, 60)]
    star = [(100 + i, 100) for i in range(1, 50)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (None, 3)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 150)}
    assert connected_components(edges.limit(0)).count() == 0
