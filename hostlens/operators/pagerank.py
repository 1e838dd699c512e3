"""PageRank as joins and aggregations over flat, pre-partitioned edge blocks.

Graph layout (built once by ``build_link_graph``):

* ``vertices``: ``id, out_weight, blocks, has_in, seed`` -- ``out_weight`` is
  the out-degree (lines, or distinct targets), ``blocks`` how many edge
  blocks the vertex's out-edges are split into, ``seed`` its teleport share.
* ``links``: ``src, block, dst, weight`` -- one row per distinct pair with
  its multiplicity, hash-partitioned and sorted by ``(src, block)`` and persisted,
  so the edges are never moved or sorted again. A source with more than ``block_edges``
  targets is split into several blocks, so even a vertex holding a third of
  all edges is spread over many tasks.

One iteration: every sending vertex's share ``p / out_weight`` is copied to
its blocks and shuffled (one row per vertex and block, never per edge),
joined with the edge blocks in place, and the products are summed per
target with partial aggregation, which absorbs hubs. A union with the
vertex rows keeps vertices without in-edges in the same aggregation, so no
extra join against the vertex list is needed.

Rank state is written after every iteration (``RankRun``) with a commit
record holding the dangling mass; that write is the lineage cut, the
restart point after a failure, and the saved state users can inspect.

Two models are provided, as documented on ``RankRun``:

* ``deferred``: every line counts; the dangling mass L collected in one
  iteration is handed back, as ``(1-a) L / N`` per vertex, in the next.
  Stored ranks exclude the pending hand-back, so
  ``sum(r) + (1-a) L = 1``. Adding the last hand-back gives the usual
  (textbook) power iterate.
* ``drop``: distinct edges; rank on dangling vertices is lost, and only
  vertices with an in-edge receive a new rank.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hostlens.operators.graph import edge_pairs
from hostlens.workspace import list_dir, path_exists, read_small_file, write_small_file

log = logging.getLogger(__name__)

DEFAULT_BLOCK_EDGES = 1 << 20
#: Distinct edges in a partition of the persisted blocks, at about 30 bytes each. Starting a task costs
#: as much as passing rank along some 100,000 edges, so a small graph is not cut into as many partitions as a large one.
PARTITION_EDGES = 4_000_000
LEAST_PARTITION_EDGES = 250_000
DEFAULT_TELEPORT = 0.01
#: Iterations towards a fixed point after which their results are mixed.
MIX_EVERY = 12
STATE_COLUMNS = ["id", "out_weight", "blocks", "has_in", "seed", "rank", "prev"]


@dataclass
class LinkGraph:
    """A graph prepared for rank propagation (see module docstring)."""

    vertices: DataFrame
    links: DataFrame | None
    n: int
    dangling: int
    seeds: int
    id_type: str = "long"

    def unpersist(self) -> None:
        if self.links is not None:
            self.links.unpersist()
        self.vertices.unpersist()


def _vertex_table(pairs: DataFrame, block_edges: int) -> DataFrame:
    zero = F.lit(0.0)
    out_side = pairs.select(
        F.col("src").alias("id"),
        F.col("weight").alias("out_weight"),
        F.lit(1).cast("long").alias("out_pairs"),
        F.lit(False).alias("has_in"),
    )
    in_side = pairs.select(
        F.col("dst").alias("id"),
        zero.alias("out_weight"),
        F.lit(0).cast("long").alias("out_pairs"),
        F.lit(True).alias("has_in"),
    )
    grouped = out_side.unionByName(in_side).groupBy("id").agg(
        F.sum("out_weight").alias("out_weight"),
        F.sum("out_pairs").alias("out_pairs"),
        F.max("has_in").alias("has_in"),
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.col("out_pairs") / F.lit(block_edges)).cast("int"))
    return grouped.select("id", "out_weight", blocks.alias("blocks"), "has_in")


def in_place(links: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Edges persisted where each iteration's join on ``keys`` needs them, in its order."""
    default = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not partitions:
        n = links.count()
        partitions = max(1, min(default, -(-n // LEAST_PARTITION_EDGES)), -(-n // PARTITION_EDGES))
    placed = links.repartition(partitions, *keys).sortWithinPartitions(*keys)
    placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()
    return placed


def _prepare(
    spark: SparkSession,
    edges: DataFrame,
    distinct: bool,
    block_edges: int,
    partitions: int | None,
    store_path: str | None,
    with_links: bool,
) -> tuple[DataFrame, DataFrame | None, int, int]:
    """Aggregate pairs once; derive the vertex table and the persisted edge blocks."""
    # Pairs feed both the vertex table and the edge blocks: aggregate them once.
    pairs = (
        edge_pairs(edges)
        .select("src", "dst", (F.lit(1.0) if distinct else F.col("lines").cast("double")).alias("weight"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        verts = _vertex_table(pairs, block_edges)
        obs = Observation("link-graph")
        counted = verts.observe(
            obs, F.count(F.lit(1)).alias("n"), F.count_if(F.col("out_weight") == 0).alias("dangling")
        )
        if store_path:
            counted.write.parquet(f"{store_path}/vertices")
            verts = spark.read.parquet(f"{store_path}/vertices")
        else:
            verts = verts.persist(StorageLevel.MEMORY_AND_DISK)
            counted.write.format("noop").mode("overwrite").save()
        n, dangling = int(obs.get["n"]), int(obs.get["dangling"])
        if not with_links:
            return verts, None, n, dangling
        links = pairs.join(verts.select(F.col("id").alias("src"), "blocks"), "src").select(
            "src",
            F.pmod(F.xxhash64("dst"), F.col("blocks")).cast("int").alias("block"),
            "dst",
            "weight",
        )
        if store_path:
            links.write.parquet(f"{store_path}/links")
            links = spark.read.parquet(f"{store_path}/links")
        links = in_place(links, partitions, "src", "block")
    finally:
        pairs.unpersist()
    return verts, links, n, dangling


def build_link_graph(
    edges: DataFrame,
    *,
    distinct: bool = False,
    block_edges: int = DEFAULT_BLOCK_EDGES,
    partitions: int | None = None,
    store_path: str | None = None,
    seeds: DataFrame | None = None,
    num_vertices: int | None = None,
    with_links: bool = True,
) -> LinkGraph:
    """Prepare ``edges (src, dst)`` for rank propagation.

    ``distinct`` collapses parallel edges (weight 1) instead of adding their
    weight. ``seeds`` (a frame of ``id``) restricts the teleport to those
    vertices, equally; by default it is uniform. ``store_path`` writes the
    prepared graph once, so the persisted copies can be rebuilt from it
    after losing executors. ``num_vertices`` overrides N in the uniform
    teleport (the vertex count is used otherwise). Without ``with_links`` only the
    vertices are prepared, for work that sends no rank along edges.
    """
    spark = edges.sparkSession
    current = f"{store_path}/CURRENT" if store_path else None
    if current and path_exists(spark, current):
        # A graph stored by an earlier, interrupted run of the same job is reused as is.
        build = f"{store_path}/{read_small_file(spark, current).strip()}"
        verts = spark.read.parquet(f"{build}/vertices")
        row = verts.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("out_weight") == 0).alias("d")).first()
        n, dangling = int(row["n"]), int(row["d"])
        links = in_place(spark.read.parquet(f"{build}/links"), partitions, "src", "block") if with_links else None
    else:
        # Each build writes to its own folder and is recorded in CURRENT once complete.
        name = f"build-{uuid.uuid4().hex[:12]}"
        build = f"{store_path}/{name}" if store_path else None
        verts, links, n, dangling = _prepare(spark, edges, distinct, block_edges, partitions, build, with_links)
        if current and with_links:
            write_small_file(spark, current, name + "\n")
    if seeds is not None:
        marked = verts.join(seeds.select("id").distinct().withColumn("_seed", F.lit(True)), "id", "left")
        s = int(marked.agg(F.count_if(F.col("_seed"))).first()[0])
        share = F.when(F.col("_seed"), F.lit(1.0 / s) if s else F.lit(0.0)).otherwise(F.lit(0.0))
        seeded = marked.select("id", "out_weight", "blocks", "has_in", share.alias("seed"))
        n_seeds = s
    else:
        norm = num_vertices or n
        seeded = verts.withColumn("seed", F.lit(1.0 / norm) if norm else F.lit(0.0))
        n_seeds = n
    if with_links:
        seeded = seeded.persist(StorageLevel.MEMORY_AND_DISK)
    id_type = "string" if edges.schema["src"].dataType.simpleString() == "string" else "long"
    return LinkGraph(seeded, links, num_vertices or n, dangling, n_seeds, id_type)


def initial_state(graph: LinkGraph) -> DataFrame:
    """Every vertex with rank 1/N."""
    start = F.lit(1.0 / graph.n) if graph.n else F.lit(0.0)
    return graph.vertices.withColumn("rank", start).withColumn("prev", F.lit(None).cast("double"))


def seed_state(graph: LinkGraph) -> DataFrame:
    """Every vertex with its teleport share as rank (a start for seeded models)."""
    return graph.vertices.withColumn("rank", F.col("seed")).withColumn("prev", F.lit(None).cast("double"))


def messages(graph: LinkGraph, state: DataFrame, hand_back: float = 0.0) -> DataFrame:
    """Rank flowing along every pair: ``(id, mass)`` rows keyed by target.

    A sender sends ``p = rank + hand_back * seed`` split over its
    out-weight; ``hand_back`` is the damped dangling mass ``(1-a) L`` that is
    handed back along the seed vector (``1/N`` each when uniform).
    """
    p = F.col("rank") + F.lit(hand_back) * F.col("seed")
    send = state.where(F.col("out_weight") > 0).select(
        F.col("id").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        (p / F.col("out_weight")).alias("unit"),
    )
    return send.join(graph.links, ["src", "block"]).select(
        F.col("dst").alias("id"), (F.col("unit") * F.col("weight")).alias("mass")
    )


def handed_back(state: DataFrame, hand_back: float) -> DataFrame:
    """Every vertex's rank plus its share of the handed-back dangling mass.

    ``hand_back`` is the damped dangling mass ``(1-a) L``; each vertex gains
    ``hand_back * seed`` (``(1-a) L / N`` with the uniform teleport).
    """
    return state.withColumn("rank", F.col("rank") + F.lit(hand_back) * F.col("seed"))


def dangling_mass(state: DataFrame, hand_back: float = 0.0) -> DataFrame:
    """One row: ``dangling_vertices`` and the rank they hold once ``hand_back`` is applied."""
    dangling = F.col("out_weight") == 0
    p = F.col("rank") + F.lit(hand_back) * F.col("seed")
    return state.agg(
        F.count_if(dangling).alias("dangling_vertices"),
        F.coalesce(F.sum(F.when(dangling, p)), F.lit(0.0)).alias("dangling_mass"),
    )


def line_contributions(lines: DataFrame, state: DataFrame, hand_back: float = 0.0) -> DataFrame:
    """Rank carried by every edge line ``(.., src, dst)``: ``p(src) / out_weight(src)``.

    ``lines`` keeps all its columns and gains ``mass``; parallel lines each
    carry their own share, so per source the masses add up to ``p(src)``.
    """
    unit = state.where(F.col("out_weight") > 0).select(
        F.col("id").alias("src"),
        ((F.col("rank") + F.lit(hand_back) * F.col("seed")) / F.col("out_weight")).alias("mass"),
    )
    return lines.join(unit, "src")


def apply_teleport(incoming: DataFrame, teleport: float, extra: float = 0.0) -> DataFrame:
    """``rank = (1-a) * mass + (a + extra) * seed`` for rows with ``mass`` and ``seed``."""
    rank = F.lit(1.0 - teleport) * F.col("mass") + F.lit(teleport + extra) * F.col("seed")
    return incoming.withColumn("rank", rank)


def incoming_mass(graph: LinkGraph, state: DataFrame, hand_back: float = 0.0) -> DataFrame:
    """Total mass into every vertex with at least one in-edge: ``(id, mass)``."""
    return messages(graph, state, hand_back).groupBy("id").agg(F.sum("mass").alias("mass"))


def step(
    graph: LinkGraph,
    state: DataFrame,
    *,
    teleport: float,
    hand_back: float = 0.0,
    keep: str = "all",
    extra_teleport: float = 0.0,
    keep_prev: bool = True,
) -> DataFrame:
    """One iteration: ``rank' = (1-a) * incoming + (a + extra_teleport) * seed``.

    ``keep="all"`` returns every vertex; ``keep="linked"`` only vertices
    with an in-edge (the ``drop`` model). ``extra_teleport`` adds dangling
    mass redistributed along the seed vector in the same pass. The output
    also carries ``prev``, the vertex's rank before the step (0 when absent),
    or null without ``keep_prev``.
    """
    if keep == "all":
        prev = F.col("rank") if keep_prev else F.lit(None).cast("double")
        base = state.select("id", "out_weight", "blocks", "has_in", "seed", prev.alias("prev"))
    elif keep == "linked":
        base = graph.vertices.where(F.col("has_in")).select(
            "id", "out_weight", "blocks", "has_in", "seed", F.lit(0.0).alias("prev")
        )
    else:
        raise ValueError(f"keep must be 'all' or 'linked', not {keep!r}")
    base = base.withColumn("mass", F.lit(0.0))
    incoming = messages(graph, state, hand_back).select(
        "id",
        F.lit(None).cast("double").alias("out_weight"),
        F.lit(None).cast("int").alias("blocks"),
        F.lit(None).cast("boolean").alias("has_in"),
        F.lit(None).cast("double").alias("seed"),
        F.lit(None).cast("double").alias("prev"),
        "mass",
    )
    grouped = base.unionByName(incoming).groupBy("id").agg(
        F.max("out_weight").alias("out_weight"),
        F.max("blocks").alias("blocks"),
        F.max("has_in").alias("has_in"),
        F.max("seed").alias("seed"),
        F.max("prev").alias("prev"),
        F.sum("mass").alias("mass"),
    )
    return apply_teleport(grouped, teleport, extra_teleport).select(
        "id", "out_weight", "blocks", "has_in", "seed", "rank", "prev"
    )


def mix_shares(states: Sequence[DataFrame]) -> list[float]:
    """How to mix successive states ``(id, value, lack)`` of a linear iteration so that the least is still lacking.

    ``lack`` is what an iteration would still change. The shares add up to 1. Of all such mixes, theirs has the least sum of
    ``lack^2 / value``, with the values of the last state. In this measure an iteration never adds to what is lacking, so a mix
    is at least as good as the last state. Rank that circles in a group of vertices without a way out hardly changes from one
    iteration to the next, and a mix settles it at once. An id that a state doesn't have lacks nothing there.
    """
    n = len(states)
    rows = [s.select("id", F.lit(i).alias("i"), "value", "lack") for i, s in enumerate(states)]
    together = rows[0]
    for more in rows[1:]:
        together = together.unionByName(more)
    lacks = [F.sum(F.when(F.col("i") == i, F.col("lack")).otherwise(0.0)).alias(f"lack_{i}") for i in range(n)]
    per_id = together.groupBy("id").agg(F.max(F.when(F.col("i") == n - 1, F.col("value"))).alias("value"), *lacks)
    cells = list(itertools.combinations_with_replacement(range(n), 2))
    sums = [F.coalesce(F.sum(F.col(f"lack_{i}") * F.col(f"lack_{j}") / F.col("value")), F.lit(0.0)) for i, j in cells]
    products = np.zeros((n, n))
    for (i, j), total in zip(cells, per_id.where("value > 0").agg(*sums).first()):
        products[i, j] = products[j, i] = total
    # In terms of steps from the last state, which may well depend on each other.
    steps = np.hstack([np.eye(n - 1), -np.ones((n - 1, 1))])
    between, towards = steps @ products @ steps.T, -(steps @ products)[:, -1]
    size = np.sqrt(np.maximum(np.diag(between), 0.0))
    size[size == 0] = 1.0
    shares = np.linalg.lstsq(between / np.outer(size, size), towards / size, rcond=1e-13)[0] / size
    return [*map(float, shares), float(1.0 - shares.sum())]


def mixed(states: Sequence[DataFrame], shares: Sequence[float], columns: Sequence[str]) -> DataFrame:
    """The sums ``(id, *columns)`` of several states, each times its share."""
    parts = [s.select("id", *[(F.lit(share) * F.col(c)).alias(c) for c in columns]) for s, share in zip(states, shares)]
    together = parts[0]
    for more in parts[1:]:
        together = together.unionByName(more)
    return together.groupBy("id").agg(*[F.sum(c).alias(c) for c in columns])


# ------------------------------------------------------------------ runs


@dataclass
class Commit:
    iteration: int
    dangling_mass: float
    rank_sum: float
    delta: float | None = None


COMMIT_SCHEMA = (
    "run_id string, iteration int, committed_at timestamp_ntz, dangling_mass double, teleport double, "
    "rank_sum double, dangling_rank double, min_rank double, min_positive_rank double, delta double, "
    "state_path string"
)


@dataclass
class RankRun:
    """A PageRank run whose state is saved after every iteration.

    Layout below ``root``: ``ranks/iteration=<k>/<attempt>/`` (the state
    after iteration k, a Parquet table) and ``commits/iteration=<k>.json``
    (one record: run_id, iteration, committed_at, dangling_mass, teleport,
    the sums observed while the state was written and the state's folder).
    The commit record is written only after the state is complete,
    atomically, so a state without one is never used, a stop at any point
    resumes from the last commit, and nothing is ever overwritten.

    ``model``:

    * ``deferred`` -- stored rank r excludes the pending hand-back of the
      dangling mass L: ``p = r + (1-a) L s``; ``L' = sum of p over dangling
      vertices``; ``r' = (1-a) * sum p(u)/out(u) + a s``. With a uniform
      ``s = 1/N`` this is the batch chain, and ``textbook_ranks`` adds the
      last hand-back.
    * ``drop`` -- ``r' = (1-a) * sum r(u)/out(u) + a s`` for vertices with an
      in-edge only; the mass of dangling vertices is lost.
    * ``stationary`` -- the same map as the textbook iterate, stored with the
      hand-back already applied, iterated by ``converge`` to its fixed point.
    """

    spark: SparkSession
    root: str
    graph: LinkGraph
    teleport: float = DEFAULT_TELEPORT
    model: str = "deferred"
    run_id: str = "run"
    history: list[Commit] = field(default_factory=list)

    def new_state_path(self, k: int) -> str:
        return f"{self.root}/ranks/iteration={k}/attempt-{uuid.uuid4().hex[:12]}"

    def commit_path(self, k: int) -> str:
        return f"{self.root}/commits/iteration={k}.json"

    def committed_iterations(self) -> list[int]:
        names = list_dir(self.spark, f"{self.root}/commits")
        return sorted(
            int(n[len("iteration=") : -len(".json")]) for n in names if n.startswith("iteration=") and n.endswith(".json")
        )

    def commits(self) -> DataFrame:
        """The commit records of this run, one row per committed iteration."""
        return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits/iteration=*.json")

    def commit_record(self, k: int) -> dict:
        return json.loads(read_small_file(self.spark, self.commit_path(k)))

    def state(self, k: int) -> DataFrame:
        return self.spark.read.parquet(self.commit_record(k)["state_path"]).select(*STATE_COLUMNS)

    def ranks(self, k: int | None = None) -> DataFrame:
        """``(id, rank)`` stored after iteration k (default: last committed)."""
        k = self.last_committed() if k is None else k
        return self.state(k).select("id", "rank")

    def last_committed(self) -> int:
        done = self.committed_iterations()
        if not done:
            raise RuntimeError(f"no committed iteration under {self.root}")
        return done[-1]

    def dangling_mass(self, k: int | None = None) -> float:
        k = self.last_committed() if k is None else k
        return float(self.commit_record(k)["dangling_mass"])

    def _write_state(self, k: int, state: DataFrame) -> dict:
        """Write the state of iteration k, observing its sums in the same pass."""
        obs = Observation(f"rank-state-{k}")
        observed = state.select(*STATE_COLUMNS).observe(
            obs,
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
            F.coalesce(F.sum(F.when(F.col("out_weight") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
            F.min("rank").alias("min_rank"),
            F.min(F.when(F.col("rank") > 0, F.col("rank"))).alias("min_positive_rank"),
            F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
            F.max(F.when(F.col("rank") > 0, F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).alias("max_change"),
        )
        path = self.new_state_path(k)
        observed.write.parquet(path)
        stats = {key: (None if v is None else float(v)) for key, v in obs.get.items()}
        stats["state_path"] = path
        return stats

    def _commit(self, k: int, dangling_mass: float, stats: dict) -> None:
        record = {
            "run_id": self.run_id,
            "iteration": k,
            "committed_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
            "dangling_mass": float(dangling_mass),
            "teleport": float(self.teleport),
            **stats,
        }
        write_small_file(self.spark, self.commit_path(k), json.dumps(record) + "\n")
        self.history.append(Commit(k, dangling_mass, stats["rank_sum"], stats.get("delta")))
        log.info("run %s: committed iteration %d (dangling mass %.6g)", self.run_id, k, dangling_mass)

    def start(self, state: DataFrame, iteration: int = 0, dangling_mass: float = 0.0) -> "RankRun":
        """Save ``state`` as iteration ``iteration`` and commit it with its dangling mass."""
        if "prev" not in state.columns:
            state = state.withColumn("prev", F.lit(None).cast("double"))
        stats = self._write_state(iteration, state)
        if self.model == "stationary":
            dangling_mass = stats["dangling_rank"]
        self._commit(iteration, dangling_mass, stats)
        return self

    def _hand_back(self, dangling_mass: float) -> float:
        if self.model == "drop":
            return 0.0
        # damped dangling mass, handed back along the seed vector
        return (1.0 - self.teleport) * dangling_mass

    def advance(self, until: int) -> "RankRun":
        """Run iterations after the last commit up to ``until`` (inclusive)."""
        if self.model == "stationary":
            raise ValueError("use converge() for the stationary model")
        k = self.last_committed()
        record = self.commit_record(k)
        dangling, dangling_rank = float(record["dangling_mass"]), float(record["dangling_rank"])
        state = self.state(k)
        keep = "linked" if self.model == "drop" else "all"
        while k < until:
            hand = self._hand_back(dangling)
            # mass the dangling vertices hold once this iteration's hand-back is applied
            next_dangling = dangling_rank + hand * self._dangling_seed_share()
            new = step(self.graph, state, teleport=self.teleport, hand_back=hand, keep=keep, keep_prev=False)
            stats = self._write_state(k + 1, new)
            self._commit(k + 1, next_dangling, stats)
            state = self.state(k + 1)
            dangling, dangling_rank = next_dangling, stats["dangling_rank"]
            k += 1
        return self

    def converge(
        self, *, rel_tol: float = 1e-6, abs_tol: float = 0.0, max_iterations: int = 10_000
    ) -> int:
        """Iterate the stationary model until the result meets the precision.

        Model: ``x = (1-a) * (sum x(u)/out(u) + D s) + a s`` with D the mass on
        dangling vertices. What an iteration still lacks is about ``1/a`` times the
        change it made. Iteration stops once twice that is below ``rel_tol`` for the
        vertex with the largest relative change, whatever the size of the graph, or once the
        summed error is below ``abs_tol``. Every ``MIX_EVERY`` iterations their results are mixed
        (see ``mix_shares``), and the mix is saved as an iteration of its own. Returns the
        iterations used; raises when ``max_iterations`` don't reach the precision.
        """
        if self.model != "stationary":
            raise ValueError("converge() needs model='stationary'")
        k = self.last_committed()
        dangling = float(self.commit_record(k)["dangling_rank"])
        state = self.state(k)
        c = 1.0 - self.teleport
        used, since_mix = 0, []
        while used < max_iterations:
            if len(since_mix) == MIX_EVERY:
                stats = self._write_state(k + 1, self._mixed(since_mix))
                self._commit(k + 1, stats["dangling_rank"], stats)
                state, dangling = self.state(k + 1), stats["dangling_rank"]
                k, used, since_mix = k + 1, used + 1, []
                continue
            new = step(self.graph, state, teleport=self.teleport, keep="all", extra_teleport=c * dangling)
            stats = self._write_state(k + 1, new)
            self._commit(k + 1, stats["dangling_rank"], stats)
            state = self.state(k + 1)
            dangling = stats["dangling_rank"]
            since_mix.append(state)
            k += 1
            used += 1
            bound = c / (1.0 - c) * (stats["delta"] or 0.0)
            if bound <= abs_tol or 2.0 * (stats["max_change"] or 0.0) / self.teleport <= rel_tol:
                break
        else:
            raise RuntimeError(f"run {self.run_id}: precision not reached after {used} iterations")
        log.info("run %s: precision reached after %d iterations", self.run_id, used)
        self.iterations_used = used
        return used

    def _mixed(self, states: list[DataFrame]) -> DataFrame:
        """The best mix of successive stationary states, as a state to go on from."""
        changes = [s.select("id", F.col("rank").alias("value"), (F.col("rank") - F.col("prev")).alias("lack")) for s in states]
        best = mixed(states, mix_shares(changes), ["rank"]).withColumnRenamed("rank", "mixed")
        # No vertex can have less than its share of the teleport.
        rank = F.greatest("mixed", F.lit(self.teleport) * F.col("seed"))
        return states[-1].drop("rank", "prev").join(best, "id").withColumn("rank", rank).withColumn("prev", F.lit(None).cast("double"))

    def _dangling_seed_share(self) -> float:
        if not hasattr(self, "_dss"):
            row = self.graph.vertices.agg(
                F.coalesce(F.sum(F.when(F.col("out_weight") == 0, F.col("seed"))), F.lit(0.0))
            ).first()
            self._dss = float(row[0])
        return self._dss

    def textbook_ranks(self, k: int | None = None) -> DataFrame:
        """Stored ranks plus the pending hand-back: the usual power iterate."""
        k = self.last_committed() if k is None else k
        hand = (1.0 - self.teleport) * self.dangling_mass(k)
        return self.state(k).select("id", (F.col("rank") + F.lit(hand) * F.col("seed")).alias("rank"))


def open_run(
    spark: SparkSession, root: str, graph: LinkGraph, *, teleport: float = DEFAULT_TELEPORT, model: str = "deferred", run_id: str = "run"
) -> RankRun:
    """A run at ``root``; starts from 1/N unless a committed iteration exists there."""
    run = RankRun(spark, root.rstrip("/"), graph, teleport, model, run_id)
    if not path_exists(spark, f"{run.root}/commits") or not run.committed_iterations():
        start = seed_state(graph) if model == "stationary" else initial_state(graph)
        run.start(start, 0, 0.0)
    return run


def pagerank(
    edges: DataFrame,
    root: str,
    *,
    iterations: int = 7,
    teleport: float = DEFAULT_TELEPORT,
    num_vertices: int | None = None,
    distinct_edges: bool = False,
    dangling: str = "deferred",
    block_edges: int = DEFAULT_BLOCK_EDGES,
) -> DataFrame:
    """PageRank of ``edges (src, dst)`` in one call: ``(id, rank)``.

    ``dangling``: ``"deferred"`` (stored ranks, hand-back pending),
    ``"textbook"`` (deferred plus the last hand-back) or ``"drop"``
    (dangling mass lost; only vertices with an in-edge). State is saved
    under ``root`` after every iteration, so calling again with the same
    ``root`` resumes instead of starting over. A ``root`` that holds a run of
    other edges or settings is refused.
    """
    if dangling not in ("deferred", "textbook", "drop"):
        raise ValueError(f"unknown treatment of dangling mass: {dangling}")
    spark = edges.sparkSession
    seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    settings = json.dumps([seen[0], str(seen[1]), teleport, num_vertices, distinct_edges, dangling == "drop"])
    recorded = f"{root.rstrip('/')}/settings.json"
    if not path_exists(spark, recorded):
        write_small_file(spark, recorded, settings)
    elif read_small_file(spark, recorded) != settings:
        raise ValueError(f"{root} holds a run of another graph or with other settings")
    model = "drop" if dangling == "drop" else "deferred"
    graph = build_link_graph(
        edges, distinct=distinct_edges, block_edges=block_edges, num_vertices=num_vertices, store_path=f"{root}/graph"
    )
    run = open_run(spark, f"{root}/state", graph, teleport=teleport, model=model).advance(iterations)
    graph.unpersist()
    return run.textbook_ranks(iterations) if dangling == "textbook" else run.ranks(iterations)
