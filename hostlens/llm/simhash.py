"""Near duplicates by SimHash, found with multi-index hashing.

A document's 64-bit fingerprint takes each bit by majority over the hashes of
its word shingles. Two documents are linked when their fingerprints differ in
few bits, and linked documents form components.

The search enumerates a small Hamming ball: each segment of the fingerprint is
varied by one bit while the others stay as they are, and the results are keys of
one shared table. Fingerprints that differ in two bits meet under a key that lies
between them. At most 65 different fingerprints can meet under a key, so a dense
cluster costs no more per document than a sparse one, and no pairs are expanded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.rows import keep_rows, stored, text_key
from hostlens.operators.components import connected_components
from hostlens.workspace import new_run

BITS = 64
SEGMENT_BITS = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text, as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased. A text shorter than a shingle is one shingle.
    """
    import xxhash

    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), 42) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` for every row of ``docs (doc_id, text)``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch.pop("text")]
            yield batch.assign(fingerprint=np.array(prints, np.int64))

    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {id_type}, text_key long, fingerprint long")


def _ball() -> list[int]:
    """Masks that leave a fingerprint as it is or change one bit of one segment, as signed integers."""
    segments = range(0, BITS, SEGMENT_BITS)
    masks = [1 << (low + bit) for low in segments for bit in range(SEGMENT_BITS)]
    return [0, *(m - (1 << BITS) if m >> (BITS - 1) else m for m in masks)]


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``max_distance`` (0, 1 or 2) bits.

    ``prints`` has distinct fingerprints. Under each key, members are linked to
    one of them, which joins the same components as all pairs would.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    spark = prints.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ball = F.array(*[F.lit(m).cast("long") for m in _ball()])
    met = (
        prints.repartition(tasks, "fingerprint")
        .select("fingerprint", F.explode(ball).alias("mask"))
        .select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("key"), "mask")
        # A member is its key with one bit changed, so the changed bits say which members there are.
        .groupBy("key")
        .agg(F.bit_or("mask").alias("changed"), F.max(F.col("mask") == 0).alias("itself"))
        .where(F.bit_count("changed") + F.col("itself").cast("int") > 1)
    )
    present = F.filter(
        ball, lambda m: F.when(m == 0, F.col("itself")).otherwise(m.bitwiseAND(F.col("changed")) != 0)
    )
    if max_distance < 2:  # members other than the key itself are two bits apart
        met = met.where("itself")
    members = F.transform(present, lambda m: m.bitwiseXOR(F.col("key")))
    centre = F.array_min("members") if max_distance == 2 else F.col("key")
    links = met.withColumn("members", members).select(F.explode("members").alias("src"), centre.alias("dst"))
    distance = F.bit_count(F.col("src").bitwiseXOR(F.col("dst")))
    return links.where((distance > 0) & (distance <= max_distance))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The component of every row of ``docs``.

    Columns: doc_id, text_key, fingerprint, component_id (smallest doc_id of the
    component; null when it has none), kept (one row of the component, up to rows that
    repeat both doc_id and text). Texts without words have fingerprint 0 and are
    linked like any other. Other columns are ignored.
    """
    run = new_run(docs.sparkSession, "simhash")
    rows = stored(fingerprints(docs, shingle_words), run.path("fingerprints"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), run.path("distinct"))
    component = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    joined = distinct.join(component, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    joined = stored(joined, run.path("joined"))
    firsts = stored(joined.groupBy("component").agg(F.min("first").alias("keep")), run.path("firsts"))
    labels = stored(joined.join(firsts, "component").select("fingerprint", "keep"), run.path("labels"))
    return rows.join(labels, "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("keep.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_key") == F.col("keep.text_key"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each component; columns stay as they are."""
    return keep_rows(docs, near_duplicates(docs, shingle_words, max_distance).where("kept"))
