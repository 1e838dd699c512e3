"""Components, cores, clustering and reach of vertices against plain searches."""

import itertools
import random

import pytest
from hostlens.operators.strong_components import strong_components


def edge_frame(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def reached(edges, start):
    seen, stack = {start}, [start]
    while stack:
        for v in edges.get(stack.pop(), ()):
            if v not in seen:
                seen.add(v)
                stack.append(v)
    return seen


def expected_strong(edges):
    out, into = {}, {}
    for a, b in edges:
        out.setdefault(a, set()).add(b)
        into.setdefault(b, set()).add(a)
    found = {}
    for v in sorted({v for edge in edges for v in edge}):
        if v not in found:
            for w in reached(out, v) & reached(into, v):
                found[w] = v
    return found


def long_shapes():
    """A cycle of 3000 vertices with a chord, a long dead end, a path, two cycles joined one way, a grid."""
    draw = random.Random(1)
    names = draw.sample(range(10**6), 9000)
    edges = [(names[i], names[(i + 1) % 3000]) for i in range(3000)] + [(names[7], names[2500])]
    edges += [(names[i], names[i + 1]) for i in range(2999, 5000)]
    edges += [(names[i], names[i + 1]) for i in range(6000, 6500)] + [(names[6500], names[6000]), (names[6100], names[7000])]
    edges += [(names[i], names[i + 1]) for i in range(7000, 7400)] + [(names[7400], names[7000])]
    edges += [(names[8000 + 10 * r + c], names[8000 + 10 * r + c + 1]) for r in range(10) for c in range(9)]
    edges += [(names[8000 + 10 * r + c], names[8010 + 10 * r + c]) for r in range(9) for c in range(10)]
    return edges


def random_edges(seed, vertices, count):
    draw = random.Random(seed)
    edges = [(draw.randrange(vertices), draw.randrange(vertices)) for _ in range(count)]
    return edges + edges[:20]


def test_strong_components_match_plain_reach(spark):
    apart = [[(a + k * 10**7, b + k * 10**7) for a, b in edges] for k, edges in enumerate(
        [long_shapes(), random_edges(3, 300, 420), random_edges(4, 400, 1200), [(5, 5)], [(2, 1), (1, 2), (1, 1)]]
    )]
    edges = [edge for part in apart for edge in part]
    found = {r.node: r.component for r in strong_components(edge_frame(spark, edges)).collect()}
    assert found == expected_strong(edges)


def test_strong_components_of_no_edges(spark):
    assert strong_components(edge_frame(spark, [])).count() == 0


@pytest.fixture(scope="module")
def tangle():
    """Random links, a hub, a group that exchanges links, a tail and a vertex that only links to itself."""
    edges = random_edges(8, 120, 500) + [(0, i) for i in range(1, 110)] + [(i, j) for i in range(130, 139) for j in range(130, 139)]
    return edges + [(200 + i, 201 + i) for i in range(12)] + [(212, 3), (300, 300)]


def neighbours_of(edges):
    near = {v: set() for edge in edges for v in edge}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def density(edges, group):
    return sum(a < b and (b, a) in edges for a, b in edges if a in group and b in group) / len(group)
