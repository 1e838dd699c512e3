"""PageRank jobs: the batch chain, the in-memory variant, the textbook and
stationary values, TrustRank, saved-state restarts and host-level views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import graph as g
from hostlens.operators import sketches
from hostlens.operators.clicks import click_hosts, top_queries
from hostlens.operators.host_links import backlinks, reciprocal_link_ratio
from hostlens.operators.ordering import top_n, with_position, write_single_text_file
from hostlens.operators.pagerank import (
    DEFAULT_TELEPORT,
    LinkGraph,
    RankRun,
    build_link_graph,
    handed_back,
    incoming_mass,
    line_contributions,
    open_run,
    pagerank,
)
from hostlens.operators.pagerank import dangling_mass as dangling_mass_of
from hostlens.operators.rank_updates import update_ranks
from hostlens.plans.link_graph import VALID_EDGES_SQL, edge_lines, vertex_hosts
from hostlens.plans.link_graph import edges as numeric_edges
from hostlens.sources.clicks import read_click_log
from hostlens.sources.edges import edge_line_rejects, read_edge_list
from hostlens.workspace import RunDir, list_dir, new_run, path_exists, read_table, run_at

ITERATIONS = 7


# ------------------------------------------------------------- building


def write_ranking(ranks: DataFrame, path: str, overwrite: bool = False) -> str:
    """One file of ``id TAB rank`` lines, highest rank first, ties by id."""
    text = F.concat_ws("\t", F.col("id").cast("string"), F.col("rank").cast("string"))
    return write_single_text_file(ranks, text, [F.col("rank").desc(), F.col("id").asc()], path, overwrite)


def finish_ranking(ranks: DataFrame, folder: str) -> str:
    """Write the ranking file of a run in ``folder``, unless an earlier call finished it; returns its path."""
    spark = ranks.sparkSession
    tried = [f"{folder}/{name}" for name in list_dir(spark, folder) if name.startswith("ranking")]
    for path in tried:
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return write_ranking(ranks, f"{folder}/ranking-{len(tried) + 1}" if tried else f"{folder}/ranking")


def write_ranking_tuples(ranks: DataFrame, path: str, overwrite: bool = False) -> str:
    """``(rank,id)`` lines, globally ordered by rank descending across part files."""
    text = F.concat(F.lit("("), F.col("rank").cast("string"), F.lit(","), F.col("id").cast("string"), F.lit(")"))
    ordered = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).select(text.alias("value"))
    ordered.write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return path


@dataclass
class BatchRank:
    """A finished batch PageRank run and where it keeps its files."""

    run: RunDir
    ranks: RankRun

    @property
    def graph(self) -> LinkGraph:
        return self.ranks.graph


def batch_pagerank(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    *,
    id_type: str = "string",
    model: str = "deferred",
    iterations: int = ITERATIONS,
    teleport: float = DEFAULT_TELEPORT,
) -> BatchRank:
    """Parse the edge lists, set malformed lines aside, store the graph and
    iteration 0, then run and commit every iteration."""
    run = new_run(spark, job)
    lines = edge_lines(spark, tables_dir)
    edge_line_rejects(lines).write.parquet(run.path("rejected_lines"))
    edges = read_edge_list(lines, id_type).select("src", "dst")
    graph = build_link_graph(edges, distinct=(model == "drop"), store_path=run.path("graph"))
    ranks = open_run(spark, run.path("state"), graph, teleport=teleport, model=model, run_id=job)
    ranks.advance(iterations)
    graph.unpersist()
    return BatchRank(run, ranks)


def textbook_vertex_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric-id multigraph, 7 deferred iterations plus the final hand-back."""
    result = batch_pagerank(spark, tables_dir, "pagerank-textbook-numeric", id_type="long")
    return result.ranks.textbook_ranks()


# ----------------------------------------------------------------- jobs


def pagerank_deferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch chain on text ids; also writes the ranking file."""
    result = batch_pagerank(spark, tables_dir, "pagerank-deferred")
    ranks = result.ranks.ranks()
    write_ranking(ranks, result.run.path("ranking"))
    return ranks


def pagerank_drop_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The in-memory variant: distinct numeric edges, dangling mass lost."""
    result = batch_pagerank(spark, tables_dir, "pagerank-drop", id_type="long", model="drop")
    ranks = result.ranks.ranks()
    write_ranking_tuples(ranks, result.run.path("ranking"))
    return ranks


def pagerank_textbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch chain plus the last hand-back, so ranks sum to 1."""
    return batch_pagerank(spark, tables_dir, "pagerank-textbook").ranks.textbook_ranks()


def pagerank_init_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency (repeats kept, sorted) of every vertex with its initial rank 1/N.

    Stores the adjacency and the rank state as iteration 0, committed with
    dangling mass 0.
    """
    run = new_run(spark, "pagerank-init")
    edges = read_edge_list(edge_lines(spark, tables_dir), "string").select("src", "dst")
    graph = build_link_graph(edges, store_path=run.path("graph"))
    open_run(spark, run.path("state"), graph, run_id="pagerank-init")
    graph.unpersist()
    g.adjacency(edges).write.parquet(run.path("graph", "adjacency"))
    adjacency = spark.read.parquet(run.path("graph", "adjacency"))
    return adjacency.select("id", "targets", F.lit(1.0 / graph.n).alias("rank"))


def order_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex's rounded rank and global position; writes the ranking file."""
    result = batch_pagerank(spark, tables_dir, "pagerank-order")
    rounded = result.ranks.ranks().select("id", F.round("rank", 12).alias("rank"))
    placed = with_position(rounded, [F.col("rank").desc(), F.col("id").asc()], "pos", result.run.path("ordered"))
    text = F.concat_ws("\t", F.col("id"), F.col("rank").cast("string"))
    write_single_text_file(placed, text, [F.col("pos").asc()], result.run.path("ranking"))
    return placed.select("id", "rank", "pos")


def mass_invariant_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per iteration: rank sum, dangling mass and their conserved total."""
    result = batch_pagerank(spark, tables_dir, "pagerank-invariant")
    a = result.ranks.teleport
    return result.ranks.commits().select(
        F.col("iteration").cast("int").alias("iteration"),
        "rank_sum",
        "dangling_mass",
        (F.col("rank_sum") + F.lit(1.0 - a) * F.col("dangling_mass")).alias("total"),
    )


def host_pagerank_from(ranks: DataFrame, hosts: DataFrame) -> DataFrame:
    """Vertex ranks summed per mapped host: ``(host, vertices, rank)``."""
    mapped = hosts.where(F.col("host").isNotNull())
    return ranks.join(mapped, "id").groupBy("host").agg(
        F.count(F.lit(1)).alias("vertices"), F.sum("rank").alias("rank")
    )


def host_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link authority per web host."""
    return host_pagerank_from(textbook_vertex_ranks(spark, tables_dir), vertex_hosts(spark, tables_dir))


def host_rank_with_top_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's link authority next to its most-clicked query."""
    hosts = host_pagerank(spark, tables_dir)
    report = top_queries(read_click_log(read_table(spark, tables_dir, "click_log")), 0)
    return hosts.join(report, "host").select("host", "rank", "query", "clicks")


def ranked_hosts_without_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts with link authority but no accepted click, by rank."""
    hosts = host_pagerank(spark, tables_dir)
    clicked = click_hosts(read_click_log(read_table(spark, tables_dir, "click_log"))).select("host").distinct()
    gap = hosts.join(clicked, "host", "left_anti").select("host", "rank")
    run = new_run(spark, "ranked-hosts-without-clicks")
    return with_position(gap, [F.col("rank").desc(), F.col("host").asc()], "pos", run.path("ordered"))


def top_ranked_vertices(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n highest-ranked vertices with their host."""
    ranks = textbook_vertex_ranks(spark, tables_dir)
    head = top_n(ranks, [F.round("rank", 12).desc(), F.col("id").asc()], n, "pos")
    return head.join(vertex_hosts(spark, tables_dir), "id", "left").select("pos", "id", "rank", "host")


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99, 0.999 of the vertex ranks."""
    return sketches.approx_quantiles(textbook_vertex_ranks(spark, tables_dir), "rank", [0.5, 0.9, 0.99, 0.999])


def backlink_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each host, the hosts that link to it and the rank they pass on."""
    ranks = textbook_vertex_ranks(spark, tables_dir)
    return backlinks(numeric_edges(spark, tables_dir), vertex_hosts(spark, tables_dir), ranks)


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, the share of its links to other hosts that is returned."""
    return reciprocal_link_ratio(numeric_edges(spark, tables_dir), vertex_hosts(spark, tables_dir))


def pagerank_continue_in_folder(
    spark: SparkSession, tables_dir: str, folder: str | None = None, stop_after: int = 3
) -> DataFrame:
    """A batch run in a named folder that is stopped, then continued there by a second call."""
    folder = folder or new_run(spark, "pagerank-folder").root
    edges = read_edge_list(edge_lines(spark, tables_dir), "string").select("src", "dst")
    stopped = pagerank(edges, folder, iterations=stop_after).withColumnRenamed("rank", "rank_at_stop")
    final = pagerank(edges, folder, iterations=ITERATIONS)
    finish_ranking(final, folder)
    return final.join(stopped, "id").select("id", "rank_at_stop", "rank")


def rank_run_compare(
    spark: SparkSession, tables_dir: str, first: str = "pr-2026-08-30-01", rerun: str = "pr-2026-09-02-01"
) -> DataFrame:
    """Per vertex, its ranks in two saved runs and their difference; null where a run lacks it."""
    saved = read_table(spark, tables_dir, "rank_results").where(F.col("run_id").isin(first, rerun))
    both = saved.groupBy("vertex_id").agg(
        F.max(F.when(F.col("run_id") == first, F.col("rank"))).alias("first_rank"),
        F.max(F.when(F.col("run_id") == rerun, F.col("rank"))).alias("rerun_rank"),
    )
    return both.withColumn("diff", F.col("rerun_rank") - F.col("first_rank"))


# ------------------------------------------------------ fixed point


def stationary_ranks(
    spark: SparkSession,
    edges: DataFrame,
    run: RunDir,
    *,
    seeds: DataFrame | None = None,
    teleport: float = DEFAULT_TELEPORT,
    rel_tol: float = 1e-6,
    abs_tol: float = 0.0,
) -> RankRun:
    """Iterate the textbook model (optionally seeded) to its fixed point."""
    graph = build_link_graph(edges, store_path=run.path("graph"), seeds=seeds)
    ranks = open_run(spark, run.path("state"), graph, teleport=teleport, model="stationary", run_id="stationary")
    if seeds is None or graph.seeds:
        ranks.converge(rel_tol=rel_tol, abs_tol=abs_tol)
    graph.unpersist()
    return ranks


def pagerank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stationary PageRank of the numeric multigraph to relative 1e-6."""
    run = new_run(spark, "pagerank-converged")
    edges = read_edge_list(edge_lines(spark, tables_dir), "long").select("src", "dst")
    ranks = stationary_ranks(spark, edges, run, rel_tol=1e-6)
    return ranks.ranks()


def pagerank_after_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks before and after a batch of link changes, the later ones brought up to date from the earlier.

    The changes are stand-ins from the edge list: lines with a number divisible by 100 were added since the
    last run, and the lines that follow them were removed.
    """
    links = read_edge_list(edge_lines(spark, tables_dir))
    added, removed = F.col("line_no") % 100 == 0, F.col("line_no") % 100 == 1
    run = new_run(spark, "pagerank-after-changes")
    before = update_ranks(links.where(~added), run.path("before"))
    after = update_ranks(links.where(added), run.path("after"), links.where(removed), run.path("before"))
    return before.withColumnRenamed("rank", "old_rank").join(after, "id", "full")


def current_verdicts(host_labels: DataFrame) -> DataFrame:
    """Latest non-null verdict per host with its time, count and whether it changed."""
    judged = host_labels.where(F.col("verdict").isNotNull())
    return judged.groupBy("host").agg(
        F.max_by("verdict", "judged_at").alias("verdict"),
        F.max("judged_at").alias("judged_at"),
        F.count(F.lit(1)).alias("judgements"),
        (F.countDistinct("verdict") > 1).alias("changed"),
    )


def spam_label_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current assessor verdict per host, resolving re-judgements."""
    return current_verdicts(read_table(spark, tables_dir, "host_labels"))


def trustrank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank teleporting only to vertices of hosts currently judged clean."""
    clean = current_verdicts(read_table(spark, tables_dir, "host_labels")).where(F.col("verdict") == "clean")
    seeds = vertex_hosts(spark, tables_dir).join(clean.select("host"), "host").select("id")
    run = new_run(spark, "trustrank")
    edges = read_edge_list(edge_lines(spark, tables_dir), "long").select("src", "dst")
    ranks = stationary_ranks(spark, edges, run, seeds=seeds, abs_tol=5e-13, rel_tol=1e-6)
    if not ranks.graph.seeds:
        return spark.createDataFrame([], "id bigint, trust double")
    return ranks.ranks().select("id", F.col("rank").alias("trust"))


# ---------------------------------------------------- saved state


@dataclass
class SavedStart:
    """The last committed iteration of a saved run, attached to the graph."""

    run_id: str
    iteration: int
    dangling_mass: float
    teleport: float
    state: DataFrame
    graph: LinkGraph

    @property
    def hand_back(self) -> float:
        """The damped dangling mass ``(1-a) L`` still to hand back."""
        return (1.0 - self.teleport) * self.dangling_mass


def committed_start(
    rank_state: DataFrame, rank_commits: DataFrame, graph: LinkGraph, run_id: str | None = None
) -> SavedStart:
    """Start state from saved ranks: the run's highest committed iteration.

    Rows of uncommitted iterations are ignored, repeated rows count once,
    ranks of ids outside the graph are dropped and graph vertices without a
    saved rank start at 0. Without ``run_id`` the most recently committed
    run is used.
    """
    commits = rank_commits.groupBy("run_id", "iteration").agg(
        F.max("committed_at").alias("committed_at"),
        F.max("dangling_mass").alias("dangling_mass"),
        F.max("teleport").alias("teleport"),
    )
    if run_id is None:
        run_id = commits.orderBy(F.col("committed_at").desc()).first()["run_id"]
    last = commits.where(F.col("run_id") == run_id).orderBy(F.col("iteration").desc()).first()
    k = int(last["iteration"])
    saved = (
        rank_state.where((F.col("run_id") == run_id) & (F.col("iteration") == k))
        .groupBy("vertex_id")
        .agg(F.max("rank").alias("saved"))
        .withColumnRenamed("vertex_id", "id")
    )
    state = graph.vertices.join(saved, "id", "left").select(
        "id", "out_weight", "blocks", "has_in", "seed", F.coalesce("saved", F.lit(0.0)).alias("rank")
    )
    return SavedStart(run_id, k, float(last["dangling_mass"]), float(last["teleport"]), state, graph)


def _saved_start(spark: SparkSession, tables_dir: str, run: RunDir, with_links: bool = True) -> SavedStart:
    edges = read_edge_list(edge_lines(spark, tables_dir), "long").select("src", "dst")
    graph = build_link_graph(edges, store_path=run.path("graph"), with_links=with_links)
    return committed_start(read_table(spark, tables_dir, "rank_state"), read_table(spark, tables_dir, "rank_commits"), graph)


def redistribute_dangling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ranks with the committed dangling mass handed back."""
    start = _saved_start(spark, tables_dir, new_run(spark, "redistribute-dangling"), with_links=False)
    return handed_back(start.state, start.hand_back).select("id", "rank")


def dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of dangling vertices and the handed-back rank they hold."""
    start = _saved_start(spark, tables_dir, new_run(spark, "dangling-mass"), with_links=False)
    return dangling_mass_of(start.state, start.hand_back)


def link_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each valid edge line carries from the saved state."""
    start = _saved_start(spark, tables_dir, new_run(spark, "link-contributions"), with_links=False)
    lines = read_edge_list(edge_lines(spark, tables_dir), "long")
    return line_contributions(lines, start.state, start.hand_back).select("file_name", "line_no", "src", "dst", "mass")


def incoming_mass_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rank flowing into each vertex with an in-edge, from the saved state."""
    run = new_run(spark, "incoming-mass")
    start = _saved_start(spark, tables_dir, run)
    incoming_mass(start.graph, start.state, start.hand_back).write.parquet(run.path("mass"))
    start.graph.unpersist()
    return spark.read.parquet(run.path("mass"))


def _resume(spark: SparkSession, tables_dir: str, run: RunDir, until: int | None) -> tuple[RankRun, int]:
    start = _saved_start(spark, tables_dir, run)
    ranks = RankRun(spark, run.path("state"), start.graph, start.teleport, "deferred", start.run_id)
    if not ranks.committed_iterations():
        ranks.start(start.state, start.iteration, start.dangling_mass)
    target = start.iteration + 1 if until is None else until
    ranks.advance(target)
    ranks.graph.unpersist()
    return ranks, target


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One iteration continued from the last committed saved state."""
    ranks, k = _resume(spark, tables_dir, new_run(spark, "pagerank-step"), None)
    return ranks.ranks(k).withColumnRenamed("id", "vertex_id")


def pagerank_resume(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Finish a stopped run from its last commit to iteration 7; writes the ranking file.

    A call that was itself stopped goes on where it was when it is repeated with the same ``folder``.
    """
    run = run_at(folder) if folder else new_run(spark, "pagerank-resume")
    ranks, k = _resume(spark, tables_dir, run, ITERATIONS)
    final = ranks.ranks(k)
    finish_ranking(final, run.root)
    return final.withColumnRenamed("id", "vertex_id")


def rank_state_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved (run, iteration): rows, repeats, commit status and usability."""
    state = read_table(spark, tables_dir, "rank_state").groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vertex_id").alias("vertices")
    )
    commits = read_table(spark, tables_dir, "rank_commits").groupBy("run_id", "iteration").agg(
        F.max("dangling_mass").alias("dangling_mass"), F.lit(True).alias("committed")
    )
    both = state.join(commits, ["run_id", "iteration"], "full")
    rows = F.coalesce("rows", F.lit(0).cast("long"))
    vertices = F.coalesce("vertices", F.lit(0).cast("long"))
    committed = F.coalesce("committed", F.lit(False))
    return both.select(
        "run_id",
        "iteration",
        rows.alias("rows"),
        vertices.alias("vertices"),
        (rows - vertices).alias("repeated"),
        committed.alias("committed"),
        "dangling_mass",
        (committed & (rows > 0) & (rows == vertices)).alias("usable"),
    )


# ------------------------------- DuckDB SQL stating the expected results


def _edges_sql(id_type: str) -> str:
    col = "{0}_text" if id_type == "string" else "{0}"
    return (
        f"SELECT file_name, line_no, {col.format('src')} AS src, {col.format('dst')} AS dst "
        f"FROM ({VALID_EDGES_SQL}) WHERE kind = 'valid'"
    )


def _graph_ctes(id_type: str, distinct: bool = False) -> str:
    pairs = "SELECT DISTINCT src, dst FROM lines" if distinct else "SELECT src, dst FROM lines"
    return f"""lines AS ({_edges_sql(id_type)}),
e AS ({pairs}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
nn AS (SELECT count(*)::DOUBLE AS n FROM v),
deg AS (SELECT v.id, count(e.src) AS deg FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.id)"""


def _deferred_steps(first: int, last: int, a: str = "0.01", guard: str | None = None) -> str:
    """CTEs s<first>..s<last>, each one batch-chain iteration of the previous.

    ``guard`` (a scalar SQL expression) skips iterations up to its value.
    """
    out = []
    for k in range(first, last + 1):
        step = f"""SELECT p.id, (1 - {a}) * coalesce(i.m, 0.0) + {a} / nn.n AS r,
         (SELECT coalesce(sum(q.p), 0.0) FROM p{k} q WHERE q.deg = 0) AS l
  FROM p{k} p CROSS JOIN nn
  LEFT JOIN (SELECT e.dst AS id, sum(q.p / q.deg) AS m FROM e JOIN p{k} q ON q.id = e.src GROUP BY e.dst) i
    ON i.id = p.id"""
        if guard is not None:
            body = f"""SELECT id, r, l FROM s{k - 1} WHERE {k} <= ({guard})
  UNION ALL
  SELECT * FROM ({step}) WHERE {k} > ({guard})"""
        else:
            body = step
        out.append(
            f"""p{k} AS MATERIALIZED (
  SELECT s.id, s.r + (1 - {a}) * s.l / nn.n AS p, d.deg FROM s{k - 1} s JOIN deg d ON d.id = s.id CROSS JOIN nn),
s{k} AS MATERIALIZED (
  {body})"""
        )
    return ",\n".join(out)


def _deferred_sql(id_type: str, select: str) -> str:
    return f"""WITH {_graph_ctes(id_type)},
s0 AS MATERIALIZED (SELECT v.id, 1.0 / nn.n AS r, 0.0::DOUBLE AS l FROM v CROSS JOIN nn),
{_deferred_steps(1, ITERATIONS)}
{select}"""


PAGERANK_DEFERRED_SQL = _deferred_sql("string", "SELECT id, r AS rank FROM s7")

PAGERANK_TEXTBOOK_SQL = _deferred_sql("string", "SELECT id, r + 0.99 * l / nn.n AS rank FROM s7 CROSS JOIN nn")

TEXTBOOK_VERTEX_RANKS_SQL = _deferred_sql("long", "SELECT id, r + 0.99 * l / nn.n AS rank FROM s7 CROSS JOIN nn")

ORDER_BY_RANK_SQL = _deferred_sql(
    "string",
    "SELECT id, round(r, 12) AS rank, row_number() OVER (ORDER BY round(r, 12) DESC, id) AS pos FROM s7",
)

MASS_INVARIANT_CHECK_SQL = _deferred_sql(
    "string",
    " UNION ALL ".join(
        f"SELECT {i} AS iteration, sum(r) AS rank_sum, max(l) AS dangling_mass, sum(r) + 0.99 * max(l) AS total FROM s{i}"
        for i in range(ITERATIONS + 1)
    ),
)

PAGERANK_INIT_STATE_SQL = f"""WITH {_graph_ctes("string")}
SELECT v.id, coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []::VARCHAR[]) AS targets,
       1.0 / any_value(nn.n) AS rank
FROM v LEFT JOIN e ON e.src = v.id CROSS JOIN nn GROUP BY v.id
"""


def _drop_sql() -> str:
    steps = ",\n".join(
        f"""s{k} AS MATERIALIZED (
  SELECT e.dst AS id, 0.99 * sum(coalesce(x.r, 0.0) / d.deg) + 0.01 / any_value(nn.n) AS r
  FROM e JOIN deg d ON d.id = e.src LEFT JOIN s{k - 1} x ON x.id = e.src CROSS JOIN nn GROUP BY e.dst)"""
        for k in range(1, ITERATIONS + 1)
    )
    return f"""WITH {_graph_ctes("long", distinct=True)},
s0 AS MATERIALIZED (SELECT v.id, 1.0 / nn.n AS r FROM v CROSS JOIN nn),
{steps}
SELECT id, r AS rank FROM s{ITERATIONS}"""


PAGERANK_DROP_DANGLING_SQL = _drop_sql()

HOST_PAGERANK_SQL = f"""WITH ranks AS ({TEXTBOOK_VERTEX_RANKS_SQL})
SELECT h.host, count(*) AS vertices, sum(ranks.rank) AS rank
FROM ranks JOIN host_vertices h ON h.vertex_id = ranks.id WHERE h.host IS NOT NULL GROUP BY h.host
"""

TOP_RANKED_VERTICES_SQL = f"""WITH ranks AS ({TEXTBOOK_VERTEX_RANKS_SQL}),
top AS (SELECT id, rank, row_number() OVER (ORDER BY round(rank, 12) DESC, id) AS pos FROM ranks)
SELECT pos, top.id, rank, h.host FROM top LEFT JOIN host_vertices h ON h.vertex_id = top.id WHERE pos <= 100
"""

SPAM_LABEL_CURRENT_SQL = """
SELECT host, arg_max(verdict, judged_at) AS verdict, max(judged_at) AS judged_at, count(*) AS judgements,
       count(DISTINCT verdict) > 1 AS changed
FROM host_labels WHERE verdict IS NOT NULL GROUP BY host
"""

RANK_STATE_CHECK_SQL = """
WITH s AS (SELECT run_id, iteration, count(*) AS rows, count(DISTINCT vertex_id) AS vertices
           FROM rank_state GROUP BY run_id, iteration),
c AS (SELECT run_id, iteration, max(dangling_mass) AS dangling_mass FROM rank_commits GROUP BY run_id, iteration)
SELECT coalesce(s.run_id, c.run_id) AS run_id, coalesce(s.iteration, c.iteration) AS iteration,
       coalesce(rows, 0) AS rows, coalesce(vertices, 0) AS vertices,
       coalesce(rows, 0) - coalesce(vertices, 0) AS repeated,
       c.run_id IS NOT NULL AS committed, c.dangling_mass,
       c.run_id IS NOT NULL AND coalesce(rows, 0) > 0 AND coalesce(rows, 0) = coalesce(vertices, 0) AS usable
FROM s FULL OUTER JOIN c ON s.run_id = c.run_id AND s.iteration = c.iteration
"""

_SAVED_CTES = f"""{_graph_ctes("long")},
cm AS (SELECT run_id, iteration, max(dangling_mass) AS l, max(teleport) AS a, max(committed_at) AS t
       FROM rank_commits GROUP BY run_id, iteration),
run AS (SELECT run_id FROM cm ORDER BY t DESC LIMIT 1),
last AS (SELECT cm.* FROM cm JOIN run USING (run_id) ORDER BY iteration DESC LIMIT 1),
saved AS (SELECT vertex_id AS id, max(rank) AS r FROM rank_state JOIN last
            ON rank_state.run_id = last.run_id AND rank_state.iteration = last.iteration GROUP BY vertex_id),
p AS (SELECT v.id, coalesce(saved.r, 0.0) + (1 - last.a) * last.l / nn.n AS p, deg.deg
      FROM v JOIN deg ON deg.id = v.id LEFT JOIN saved ON saved.id = v.id CROSS JOIN last CROSS JOIN nn)"""

REDISTRIBUTE_DANGLING_SQL = f"WITH {_SAVED_CTES} SELECT id, p AS rank FROM p"

DANGLING_MASS_SQL = f"""WITH {_SAVED_CTES}
SELECT count(*) FILTER (WHERE deg = 0) AS dangling_vertices, coalesce(sum(p) FILTER (WHERE deg = 0), 0.0) AS dangling_mass FROM p"""

LINK_CONTRIBUTIONS_SQL = f"""WITH {_SAVED_CTES}
SELECT lines.file_name, lines.line_no, lines.src, lines.dst, p.p / p.deg AS mass FROM lines JOIN p ON p.id = lines.src"""

INCOMING_MASS_SQL = f"""WITH {_SAVED_CTES}
SELECT e.dst AS id, sum(p.p / p.deg) AS mass FROM e JOIN p ON p.id = e.src GROUP BY e.dst"""

PAGERANK_STEP_SQL = f"""WITH {_SAVED_CTES},
i AS (SELECT e.dst AS id, sum(p.p / p.deg) AS m FROM e JOIN p ON p.id = e.src GROUP BY e.dst)
SELECT p.id AS vertex_id, (1 - last.a) * coalesce(i.m, 0.0) + last.a / nn.n AS rank
FROM p LEFT JOIN i ON i.id = p.id CROSS JOIN last CROSS JOIN nn"""

PAGERANK_RESUME_SQL = f"""WITH {_SAVED_CTES},
s0 AS MATERIALIZED (SELECT v.id, coalesce(saved.r, 0.0) AS r, last.l AS l
                    FROM v LEFT JOIN saved ON saved.id = v.id CROSS JOIN last),
{_deferred_steps(1, ITERATIONS, a="(SELECT a FROM last)", guard="SELECT iteration FROM last")}
SELECT id AS vertex_id, r AS rank FROM s{ITERATIONS}"""



def _host_views() -> tuple[str, str]:
    from hostlens.plans.click_report import ACCEPTED_CLICKS_SQL, TOP_QUERY_PER_HOST_SQL

    with_top = f"""WITH hp AS ({HOST_PAGERANK_SQL}), tq AS ({TOP_QUERY_PER_HOST_SQL})
SELECT hp.host, hp.rank, tq.query, tq.clicks FROM hp JOIN tq ON tq.host = hp.host"""
    without = f"""WITH hp AS ({HOST_PAGERANK_SQL}),
ch AS (SELECT DISTINCT host FROM ({ACCEPTED_CLICKS_SQL}) WHERE accepted)
SELECT host, rank, row_number() OVER (ORDER BY rank DESC, host) AS pos
FROM hp WHERE host NOT IN (SELECT host FROM ch)"""
    return with_top, without


HOST_RANK_WITH_TOP_QUERY_SQL, RANKED_HOSTS_WITHOUT_CLICKS_SQL = _host_views()
