import glob
import re

import numpy as np
import pytest

from hostlens.operators.pagerank import build_link_graph, open_run, pagerank
from hostlens.plans import link_rank as lr
from hostlens.sources.edges import read_edge_list
from tests.compare import assert_matches_sql
from tests.test_graph import golden_edges, lines_frame

# Exact-fraction values for the golden graph, N = 6, teleport 0.01.
DEFERRED = {
    1: {1: 0.139166666667, 2: 0.111666666667, 3: 0.276666666667, 4: 0.056666666667, 5: 0.001666666667, 6: 0.084166666667},
    2: {1: 0.139166666667, 2: 0.129816666667, 3: 0.340191666667, 4: 0.111116666667, 5: 0.001666666667, 6: 0.029716666667},
    7: {1: 0.149277715451, 2: 0.124477190999, 3: 0.351086344150, 4: 0.130111758393, 5: 0.001666666667, 6: 0.020832623725},
}
DEFERRED_DANGLING = {1: 0.333333333333, 2: 0.250833333333, 7: 0.224795657187}
DROP = {
    1: {1: 0.139166666667, 2: 0.084166666667, 3: 0.304166666667, 4: 0.056666666667, 6: 0.084166666667},
    2: {1: 0.102041666667, 2: 0.070554166667, 3: 0.254254166667, 4: 0.102041666667, 6: 0.001666666667},
    7: {1: 0.037675061533, 2: 0.024333875611, 3: 0.089271731984, 4: 0.037675061533, 6: 0.001666666667},
}


def ranks_dict(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def close(a, b, tol=1e-12):
    assert set(a) == set(b)
    for k in a:
        assert abs(a[k] - b[k]) <= tol, (k, a[k], b[k])


@pytest.mark.parametrize("block_edges", [1 << 20, 1])
def test_golden_deferred(spark, scratch, block_edges):
    graph = build_link_graph(golden_edges(spark), block_edges=block_edges)
    run = open_run(spark, f"{scratch}/run", graph)
    for k in (1, 2, 7):
        run.advance(k)
        close(ranks_dict(run.ranks(k)), DEFERRED[k], 5e-13)
        assert abs(run.dangling_mass(k) - DEFERRED_DANGLING[k]) < 5e-13
    textbook = ranks_dict(run.textbook_ranks())
    assert abs(sum(textbook.values()) - 1.0) < 1e-12
    assert abs(textbook[3] - 0.388177627586) < 5e-13
    for i, row in enumerate(sorted(run.commits().collect(), key=lambda r: r["iteration"])):
        assert abs(row["rank_sum"] + 0.99 * row["dangling_mass"] - 1.0) < 1e-12


@pytest.mark.parametrize("block_edges", [1 << 20, 1])
def test_golden_drop(spark, scratch, block_edges):
    graph = build_link_graph(golden_edges(spark), distinct=True, block_edges=block_edges)
    run = open_run(spark, f"{scratch}/run", graph, model="drop")
    for k in (1, 2, 7):
        run.advance(k)
        close(ranks_dict(run.ranks(k)), DROP[k], 5e-13)


def test_repeated_edges_do_not_change_drop_model(spark, scratch):
    doubled = golden_edges(spark).unionByName(golden_edges(spark))
    a = open_run(spark, f"{scratch}/a", build_link_graph(golden_edges(spark), distinct=True), model="drop").advance(7)
    b = open_run(spark, f"{scratch}/b", build_link_graph(doubled, distinct=True), model="drop").advance(7)
    close(ranks_dict(a.ranks()), ranks_dict(b.ranks()), 1e-15)


def test_fixed_vertex_count(spark, scratch):
    graph = build_link_graph(golden_edges(spark), num_vertices=4847571)
    run = open_run(spark, f"{scratch}/run", graph).advance(1)
    assert abs(ranks_dict(run.ranks())[3] - 0.000000342440) < 5e-13


def test_cycle_and_single_edge(spark, scratch):
    cycle = read_edge_list(lines_frame(spark, ["1\t2", "2\t3", "3\t1"])).select("src", "dst")
    for model, distinct in (("deferred", False), ("drop", True)):
        run = open_run(spark, f"{scratch}/c{model}", build_link_graph(cycle, distinct=distinct), model=model).advance(7)
        close(ranks_dict(run.ranks()), {1: 1 / 3, 2: 1 / 3, 3: 1 / 3}, 1e-12)
    single = read_edge_list(lines_frame(spark, ["1\t2"])).select("src", "dst")
    run = open_run(spark, f"{scratch}/s", build_link_graph(single)).advance(7)
    close(ranks_dict(run.ranks()), {1: 0.005, 2: 0.338514696631}, 5e-13)
    run = open_run(spark, f"{scratch}/sd", build_link_graph(single, distinct=True), model="drop").advance(7)
    close(ranks_dict(run.ranks()), {2: 0.005}, 1e-15)


def test_resume_equals_unbroken_run(spark, scratch):
    graph = build_link_graph(golden_edges(spark))
    unbroken = open_run(spark, f"{scratch}/u", graph).advance(7)
    stopped = open_run(spark, f"{scratch}/s", graph).advance(3)
    assert stopped.last_committed() == 3
    resumed = open_run(spark, f"{scratch}/s", graph)
    assert resumed.last_committed() == 3
    resumed.advance(7)
    close(ranks_dict(resumed.ranks()), ranks_dict(unbroken.ranks()), 1e-15)


def numpy_stationary(src, dst, seeds=None, a=0.01):
    ids = np.unique(np.concatenate([src, dst]))
    n = len(ids)
    s_i, d_i = np.searchsorted(ids, src), np.searchsorted(ids, dst)
    deg = np.bincount(s_i, minlength=n).astype(float)
    m = np.zeros((n, n))
    np.add.at(m, (d_i, s_i), 1.0 / deg[s_i])
    s = np.full(n, 1.0 / n) if seeds is None else np.isin(ids, seeds) / np.isin(ids, seeds).sum()
    dangling = deg == 0
    # x = (1-a) (M x + (d.x) s) + a s  with sum(x) = 1: solve the linear system
    g = (1 - a) * (m + np.outer(s, dangling.astype(float)))
    x = np.linalg.solve(np.eye(n) - g, a * s)
    return dict(zip(ids.tolist(), x.tolist()))


def test_stationary_matches_linear_solve(spark, scratch):
    rng = np.random.default_rng(7)
    src = rng.integers(0, 60, 300)
    dst = np.where(rng.random(300) < 0.3, rng.integers(0, 5, 300), rng.integers(0, 80, 300))
    edges = spark.createDataFrame([(int(x), int(y)) for x, y in zip(src, dst)], "src long, dst long")
    from hostlens.workspace import RunDir

    ranks = lr.stationary_ranks(spark, edges, RunDir(f"{scratch}/st"), rel_tol=1e-7)
    got = ranks_dict(ranks.ranks())
    exact = numpy_stationary(src, dst)
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-6 * v
    seeds = np.array([1, 2, 3])
    trust = lr.stationary_ranks(
        spark, edges, RunDir(f"{scratch}/tr"), seeds=spark.createDataFrame([(int(x),) for x in seeds], "id long"),
        abs_tol=1e-13, rel_tol=1e-7,
    )
    got = ranks_dict(trust.ranks())
    exact = numpy_stationary(src, dst, seeds)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(1e-6 * v, 1e-12)


def test_rank_that_circles_settles_in_few_iterations(spark, scratch):
    # Groups without a way out (1 alone, 2-3, 4-5-6) keep 99% of what is lacking in every iteration.
    links = [(1, 1), (2, 3), (3, 2), (4, 5), (5, 6), (6, 4), (7, 1), (7, 2), (7, 4), (8, 7), (9, 7), (8, 10)]
    exact = numpy_stationary(*np.array(links).T)
    graph = build_link_graph(spark.createDataFrame(links, "src long, dst long"), store_path=f"{scratch}/graph")
    run = open_run(spark, f"{scratch}/state", graph, model="stationary")
    assert run.converge(max_iterations=60) == run.last_committed()
    got = ranks_dict(run.ranks())
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-6 * v


def test_trust_that_circles_settles_in_few_iterations(spark, scratch):
    links = [(1, 1), (2, 3), (3, 2), (7, 1), (7, 2), (8, 7), (9, 7), (8, 10)]
    exact = numpy_stationary(*np.array(links).T, seeds=[8])
    seeds = spark.createDataFrame([(8,)], "id long")
    graph = build_link_graph(spark.createDataFrame(links, "src long, dst long"), store_path=f"{scratch}/graph", seeds=seeds)
    run = open_run(spark, f"{scratch}/state", graph, model="stationary")
    run.converge(max_iterations=60, abs_tol=5e-13)
    got = ranks_dict(run.ranks())
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(1e-6 * v, 1e-12)


RANK_JOBS = [
    (lr.pagerank_deferred, lr.PAGERANK_DEFERRED_SQL),
    (lr.pagerank_drop_dangling, lr.PAGERANK_DROP_DANGLING_SQL),
    (lr.pagerank_init_state, lr.PAGERANK_INIT_STATE_SQL),
    (lr.mass_invariant_check, lr.MASS_INVARIANT_CHECK_SQL),
    (lr.host_pagerank, lr.HOST_PAGERANK_SQL),
    (lr.rank_state_check, lr.RANK_STATE_CHECK_SQL),
    (lr.spam_label_current, lr.SPAM_LABEL_CURRENT_SQL),
    (lr.link_contributions, lr.LINK_CONTRIBUTIONS_SQL),
    (lr.pagerank_resume, lr.PAGERANK_RESUME_SQL),
]


@pytest.mark.parametrize("job,sql", RANK_JOBS, ids=[j.__name__ for j, _ in RANK_JOBS])
def test_rank_jobs_match_sql_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_until_converged_on_sample_tables(spark, sf0001):
    from hostlens.plans.link_graph import edges

    pairs = edges(spark, sf0001).collect()
    src = np.array([r["src"] for r in pairs])
    dst = np.array([r["dst"] for r in pairs])
    exact = numpy_stationary(src, dst)
    got = ranks_dict(lr.pagerank_until_converged(spark, sf0001))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 1e-6 * v
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_iteration_neither_moves_nor_sorts_edges(spark, scratch):
    from hostlens.operators.pagerank import messages

    graph = build_link_graph(golden_edges(spark).repartition(3), partitions=8)
    run = open_run(spark, f"{scratch}/p", graph)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = messages(graph, run.state(0))
        sent.collect()
        plan = sent._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in plan and "InMemoryTableScan" in plan
    # The senders are moved and sorted, the edges are not.
    assert len(re.findall(r"\bSort \[", plan)) == 1 and len(re.findall(r"\bExchange hash", plan)) == 1
    graph.unpersist()


def test_jobs_release_what_they_cached(spark, sf0001):
    cached = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = cached()
    for job in (lr.dangling_mass, lr.redistribute_dangling, lr.link_contributions, lr.incoming_mass_job, lr.pagerank_step):
        assert job(spark, sf0001).count() > 0
        assert cached() == before


def test_one_call_pagerank(spark, scratch):
    edges = golden_edges(spark)
    close(ranks_dict(pagerank(edges, f"{scratch}/d")), DEFERRED[7], 5e-13)
    close(ranks_dict(pagerank(edges, f"{scratch}/x", dangling="drop", distinct_edges=True)), DROP[7], 5e-13)
    textbook = ranks_dict(pagerank(edges, f"{scratch}/t", dangling="textbook"))
    assert abs(textbook[3] - 0.388177627586) < 5e-13
    # calling again on the same folder resumes from the saved state
    close(ranks_dict(pagerank(edges, f"{scratch}/d")), DEFERRED[7], 5e-13)


def test_a_folder_with_another_run_is_refused(spark, scratch):
    pagerank(golden_edges(spark), f"{scratch}/run")
    with pytest.raises(ValueError, match="another graph"):
        pagerank(golden_edges(spark).where("src <> 1"), f"{scratch}/run")
    with pytest.raises(ValueError, match="another graph"):
        pagerank(golden_edges(spark), f"{scratch}/run", teleport=0.15)
    with pytest.raises(ValueError, match="unknown"):
        pagerank(golden_edges(spark), f"{scratch}/run", dangling="dorp")


def test_unreached_precision_is_an_error(spark, scratch):
    graph = build_link_graph(golden_edges(spark), store_path=f"{scratch}/graph")
    with pytest.raises(RuntimeError, match="precision"):
        open_run(spark, f"{scratch}/state", graph, model="stationary").converge(max_iterations=2)


def test_partitioning_does_not_change_ranks(spark, scratch):
    edges = golden_edges(spark)
    a = open_run(spark, f"{scratch}/p3", build_link_graph(edges.repartition(2), partitions=3)).advance(7)
    b = open_run(spark, f"{scratch}/p8", build_link_graph(edges.repartition(5), partitions=8, block_edges=1)).advance(7)
    close(ranks_dict(a.ranks()), ranks_dict(b.ranks()), 1e-15)


def test_jobs_can_be_repeated_in_their_folder(spark, sf0001, scratch):
    for name, job in (("resumed", lr.pagerank_resume), ("continued", lr.pagerank_continue_in_folder)):
        first, again = (sorted(map(tuple, job(spark, sf0001, folder=f"{scratch}/{name}").collect())) for _ in range(2))
        assert first == again
        with open(glob.glob(f"{scratch}/{name}/ranking/part-*")[0], encoding="utf-8") as file:
            ranks = [float(line.split("\t")[1]) for line in file]
        assert len(ranks) == len(first) and ranks == sorted(ranks, reverse=True)
