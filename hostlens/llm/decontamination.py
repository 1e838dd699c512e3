"""Benchmark passages in training documents, found by winnowing.

Every word sequence of ``GRAM`` words has a digest. From each window of
neighbouring digests only the smallest is kept as a fingerprint, so two texts
that share ``span_words`` words in a row keep the same fingerprint there.
Fingerprints of benchmark items and documents are joined, each together with the
words around it, which extends the hit to the whole shared span.

An item shorter than a span must occur whole. Its digest covers all its words,
so the window is one digest long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.membership import digest_filter, may_hold
from hostlens.llm.rows import keep_rows, stored, text_key
from hostlens.llm.words import Words, byte_class, slices, split_words
from hostlens.workspace import new_run

#: ASCII letters and digits, and every character beyond ASCII.
WORD_BYTES = byte_class(bytes(b for b in range(0x80) if not chr(b).isalnum()))
GRAM = 8
HIT_TYPE = "array<struct<start:long,size:long,fingerprint:long,words:string>>"


def _word_digests(words: Words) -> np.ndarray:
    import xxhash

    coded = words.array().dictionary_encode()
    digests = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return digests[coded.indices.to_numpy()]


def _fingerprints(digests: np.ndarray, size: int) -> np.ndarray:
    """For each place that starts ``size`` words: the smallest digest of a sequence inside them."""
    gram = min(GRAM, size)
    places = len(digests) - size + 1
    sequences = np.zeros(len(digests) - gram + 1, np.uint64)
    for k in range(gram):
        sequences = sequences * np.uint64(0x9E3779B97F4A7C15) + digests[k : k + len(sequences)]
    sequences ^= sequences >> np.uint64(32)
    sequences *= np.uint64(0xD6E8FEB86659FD93 + 2 * gram)  # odd, and another one for each length
    sequences ^= sequences >> np.uint64(32)
    lowest = sequences[:places]
    for k in range(1, size - gram + 1):
        lowest = np.minimum(lowest, sequences[k : k + places])
    return lowest


def _spans(words: Words, sizes: list[int], known: np.ndarray | None, whole: int) -> pa.Array:
    """Per text, the spans of the given sizes whose fingerprint may be known.

    Without ``known`` the texts are items: a text of fewer than ``whole`` words is one span, and other
    texts have spans of ``whole`` words only.
    """
    digests = _word_digests(words)
    text = words.text_of()
    length = np.diff(words.bounds)
    places, spans, prints = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size in sizes:
        if len(words) < size:
            continue
        found = _fingerprints(digests, size)
        good = text[: len(found)] == text[size - 1 :]
        if known is None:
            good &= (length[text[: len(found)]] == size) | (size == whole)
        else:
            good &= may_hold(known, found)
        at = np.flatnonzero(good)
        places.append(at)
        spans.append(np.full(len(at), size))
        prints.append(found[at])
    place, span, fingerprint = (np.concatenate(part) for part in (places, spans, prints))
    order = np.argsort(place, kind="stable")
    place, span, fingerprint = place[order], span[order], fingerprint[order]
    spaced = np.insert(words.letters, words.ends, 32).tobytes()
    begin = np.concatenate([[0], words.ends + np.arange(1, len(words) + 1)])
    joined = [spaced[a:b].decode() for a, b in zip(begin[place].tolist(), (begin[place + span] - 1).tolist())]
    numbers = [pa.array(c) for c in (place - words.bounds[text[place]], span, fingerprint.view(np.int64))]
    fields = pa.StructArray.from_arrays([*numbers, pa.array(joined, pa.string())], ["start", "size", "fingerprint", "words"])
    return pa.ListArray.from_arrays(np.searchsorted(text[place], np.arange(len(words.bounds))).astype(np.int32), fields)


def _scan(rows: DataFrame, sizes: list[int], known: np.ndarray | None, whole: int) -> DataFrame:
    """``rows (key, text)`` as (key, n_words, hits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), WORD_BYTES, fold_case=True)
                columns = [part.column("key"), pa.array(np.diff(words.bounds)), _spans(words, sizes, known, whole)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_words", "hits"])

    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {key_type}, n_words long, hits {HIT_TYPE}")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, span_words: int = 10) -> DataFrame:
    """Which rows of ``docs (doc_id, text)`` repeat passages of ``benchmark (item_id, text)``.

    Columns: doc_id, text_key, n_words, n_hit, items. Words are runs of ASCII letters, digits and characters
    beyond ASCII; A-Z are lower-cased. A word is hit when it lies in ``span_words`` consecutive words of an
    item, or in the whole item if that is shorter. ``items`` lists the ids of such items as sorted strings,
    each once; an item without an id counts as ''. Null texts have no words, and items without words never
    match. Repeated rows are all returned; other columns are ignored.
    """
    run = new_run(docs.sparkSession, "decontamination")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("key"), "text")
    spans = _scan(items, list(range(1, span_words + 1)), None, span_words)
    item_spans = stored(spans.select(F.col("key").alias("item"), F.explode("hits").alias("span")).select("item", "span.*"), run.path("items"))
    known = digest_filter(item_spans.select(F.col("fingerprint").alias("digest")).distinct())
    sizes = sorted(row[0] for row in item_spans.select("size").distinct().collect())  # span_words at most

    rows = docs.select(F.struct("doc_id", text_key().alias("text_key")).alias("key"), "text")
    scanned = _scan(rows, sizes, known, span_words).select(F.monotonically_increasing_id().alias("row"), "key.*", "n_words", "hits")
    scanned = stored(scanned, run.path("documents"))
    hits = scanned.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    item_words = item_spans.select("fingerprint", "words").distinct().withColumn("span", F.monotonically_increasing_id())
    item_words = stored(item_words, run.path("spans"))
    matched = stored(hits.join(item_words, ["fingerprint", "words"]).select("row", "start", "size", "span"), run.path("matches"))

    # Spans overlap, so each adds only the words beyond the furthest end before it.
    before = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = matched.withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
    n_hit = covered.groupBy("row").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit"))
    of_span = item_spans.join(item_words, ["fingerprint", "words"]).select("span", "item").distinct()
    in_row = matched.select("row", "span").distinct().join(of_span, "span").select("row", "item").distinct()
    listed = in_row.groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    found = stored(n_hit.join(listed, "row"), run.path("found"))
    return scanned.drop("hits").join(found, "row", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.0, span_words: int = 10) -> DataFrame:
    """``docs`` without rows of which more than ``max_share`` of the words repeat the benchmark; columns stay as they are.

    A row delivered several times (same doc_id, same text) is returned once.
    """
    found = contaminated_documents(docs, benchmark, span_words)
    return keep_rows(docs, found.where(F.col("n_hit") <= max_share * F.col("n_words")))
