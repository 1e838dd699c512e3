"""Exact duplicates by naming blocks.

Every text is cut into blocks of fixed size. The distinct blocks of the corpus
are sorted and numbered, then adjacent numbers are paired, and the distinct
pairs are sorted and numbered in turn, until one number is left per document.
Equal texts end with the same number and different texts with different ones,
whatever their content.

Blocks are sorted by their 64-bit digest, so only digests travel with the
documents. That order is used only after an aggregation over the whole blocks
has shown that no two of them share a digest; otherwise another digest is taken.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.rows import keep_rows, stored, text_key
from hostlens.workspace import new_run

BLOCK_CHARS = 8192


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty.

    Single spaces are already right, so only other runs are matched.
    """
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def _blocks(text: Column, block_chars: int) -> Column:
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.length(text) <= block_chars, F.array(text)).otherwise(cut)


def _seeded_digest(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def _numbered(keys: DataFrame, path: str) -> DataFrame:
    """Distinct rows of ``keys`` in sorted order, each with its integer ``name``."""
    return stored(
        keys.distinct().sort(*keys.columns).withColumn("name", F.monotonically_increasing_id()), path
    )


def name_texts(
    docs: DataFrame,
    block_chars: int = BLOCK_CHARS,
    digest: Callable[[Column, int], Column] = _seeded_digest,
) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: its identity ``(level, name)`` beside ids and digest.

    Columns: row (unique), doc_id, text_key, text_sha256, level, name. Two rows
    have equal ``level`` and ``name`` exactly when their normalised texts are equal.
    ``digest(block, seed)`` must differ by seed.
    """
    run = new_run(docs.sparkSession, "exact-dedup")
    texts = docs.select("doc_id", text_key().alias("text_key"), normalised(F.col("text")).alias("text"))
    for seed in itertools.count():
        whole = texts.select(F.explode(_blocks(F.col("text"), block_chars)).alias("block"))
        digests = whole.select(digest(F.col("block"), seed).alias("digest"), "block").distinct()
        counted = stored(digests.groupBy("digest").agg(F.count("*").alias("blocks")), run.path(f"blocks-{seed}"))
        if counted.where("blocks > 1").isEmpty():
            break
    documents = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_key",
            F.sha2(F.col("text"), 256).alias("text_sha256"),
            F.transform(_blocks(F.col("text"), block_chars), lambda b: digest(b, seed)).alias("digests"),
        ),
        run.path("documents"),
    )
    longest = documents.agg(F.max(F.size("digests"))).first()[0] or 1

    names = _numbered(counted.select("digest"), run.path("names-0"))
    cells = documents.select("row", F.size("digests").alias("left"), F.posexplode("digests").alias("pos", "digest"))
    cells = cells.join(names, "digest").select("row", "left", "pos", "name")
    done = cells.where("left = 1").select("row", F.lit(0).alias("level"), "name")
    for level in range(1, (longest - 1).bit_length() + 1):
        cells = stored(cells.where("left > 1"), run.path(f"cells-{level}"))
        even = F.col("pos") % 2 == 0
        pairs = cells.groupBy("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(even, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second"),
        )
        pairs = stored(pairs, run.path(f"pairs-{level}"))
        names = _numbered(pairs.select("first", "second"), run.path(f"names-{level}"))
        cells = pairs.join(names, ["first", "second"]).select("row", "left", "pos", "name")
        done = done.unionByName(cells.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
    return stored(documents.drop("digests").join(done, "row"), run.path("named"))


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents with equal normalised text and choose the one that stays.

    Returns one row per row of ``docs``: doc_id, text_key, keep_id (smallest
    doc_id of the group), group_size, kept, text_sha256. Exactly one row of a
    group is kept, also when rows repeat. A null text counts as empty. A null
    doc_id stays only where the whole group has none. Other columns are ignored.
    """
    named = name_texts(docs, block_chars)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    groups = stored(
        named.groupBy("level", "name").agg(F.min(order).alias("first"), F.count("*").alias("group_size")),
        new_run(docs.sparkSession, "exact-groups").path("groups"),
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        "text_key",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without later copies of a text; columns stay as they are."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))
