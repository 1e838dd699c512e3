"""Periodic runs: stretches of a text in which a few words repeat over and over.

Stuck generators, tables of rules and crawler loops leave such runs. A run
with period q is a stretch in which words q apart are equal and that no
neighbouring word extends.

If the suffixes of a text at i and i + q share exactly l words and are
preceded by different words (a maximal pair), then the stretch from i over
q + l words has period q and can't be extended. So the maximal pairs whose
distance is short against l are the runs. They are read off the tree of LCP
intervals of the suffix array, from the longest shared prefixes to the
shortest: when two lists of suffixes meet in an interval of length l, pairs are
sought between them, and only suffixes of different left words count.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.rows import text_key
from hostlens.llm.words import Words, slices, split_words

RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


def _shortest_prefix(min_length: int, min_exponent: int) -> int:
    """The fewest words that the suffixes of a pair share in any run."""
    return min(max((min_exponent - 1) * q, min_length - q) for q in range(1, min_length + 1))


def _near_repeats(symbols: np.ndarray, gram: int, min_exponent: int) -> np.ndarray:
    """Places that could belong to a pair, and perhaps others.

    In a pair of distance q that shares l words, the next l - gram + 1 places all start a
    word sequence that occurs again within q words.
    """
    n = len(symbols) - gram + 1
    if n < 2:
        return np.zeros(0, np.int64)
    spread = symbols.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(29)
    digest = np.zeros(n, np.uint64)
    for k in range(gram):
        digest = digest * np.uint64(0xD6E8FEB86659FD93) + spread[k : k + n]
    order = np.argsort(digest, kind="stable")
    gap = np.where(digest[order[1:]] == digest[order[:-1]], np.diff(order), len(symbols))
    nearest = np.full(n, len(symbols))
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    repeats = nearest < len(symbols)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeats, [False]]).astype(np.int8)))
    stretch = np.zeros(n, np.int64)
    stretch[repeats] = np.repeat(edges[1::2] - edges[::2], edges[1::2] - edges[::2])
    return np.flatnonzero(repeats & ((min_exponent - 1) * nearest <= stretch + gram - 1))


def _ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Order of all suffixes by their first 1, 2, 4, ... symbols, until all differ; each ends with a -1."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    levels = []
    size = 1
    while True:
        levels.append(np.append(rank, -1).astype(np.int32))
        if rank.max() == n - 1:
            return levels
        follow = np.zeros(n, np.int64)
        follow[: max(n - size, 0)] = rank[size:] + 1
        rank = np.unique(rank * (n + 1) + follow, return_inverse=True)[1].astype(np.int64)
        size *= 2


def _shared(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share."""
    length = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        rank = levels[level]
        length += np.where(rank[a + length] == rank[b + length], 1 << level, 0)
    return length


def _meet(one: list[int], other: list[int], length: int, left: list[int], reach: int, pairs: list[tuple]) -> list[int]:
    """Add the maximal pairs between two ascending lists of suffixes that share ``length`` words; returns both as one list."""
    few, many = (one, other) if len(one) < len(other) else (other, one)
    for x in few:
        # Suffixes this close lie in one run, where all but the run's first have the same left word.
        here = at = bisect_left(many, x)
        while at < len(many) and many[at] - x <= reach and left[many[at]] != left[x]:
            pairs.append((x, many[at] - x, length))
            at += 1
        first = bisect_left(many, x - reach, 0, here)
        if first < here and left[many[first]] != left[x]:
            pairs.append((many[first], x - many[first], length))
    if len(few) < 8:
        for x in few:
            insort(many, x)
    else:
        many += few
        many.sort()
    return many


def _maximal_pairs(places: list[int], shared: list[int], left: list[int], least: int, times: int) -> list[tuple]:
    """``(place, distance, shared words)`` of maximal pairs with ``times`` * distance <= shared words.

    ``places`` are suffixes in order, ``shared[i]`` the words that suffix i has in common with the one
    before. Pairs that share fewer than ``least`` words are left out.
    """
    pairs: list[tuple] = []
    open_intervals: list[tuple[int, list[int]]] = []
    for place, following in zip(places, [*shared[1:], 0]):
        members = [place]
        while open_intervals and open_intervals[-1][0] >= max(following, least):
            length, before = open_intervals.pop()
            members = _meet(before, members, length, left, length // times, pairs)
        if following >= least:
            open_intervals.append((following, members))
    return pairs


def find_runs(words: Words, min_length: int, min_exponent: int) -> np.ndarray:
    """Runs of all texts as rows ``(text, first word, length, period)``, words numbered within the text."""
    none = np.zeros((0, 4), np.int64)
    text = words.text_of()
    codes = words.array().dictionary_encode().indices.to_numpy().astype(np.int64)
    symbols = text * (codes.max(initial=0) + 1) + codes  # words of different texts never match
    least = _shortest_prefix(min_length, min_exponent)
    places = _near_repeats(symbols, least, min_exponent)
    if not len(places):
        return none
    # Only texts with such places are sorted.
    chosen = np.zeros(len(words.bounds) - 1, bool)
    chosen[text[places]] = True
    kept = np.flatnonzero(chosen[text])
    symbols, places = symbols[kept], np.searchsorted(kept, places)
    levels = _ranks(symbols)
    places = places[np.argsort(levels[-1][places])]
    shared = np.concatenate([[0], _shared(levels, places[:-1], places[1:])])
    left = np.concatenate([[-1], symbols[:-1]])
    shortest: dict[tuple[int, int], int] = {}
    for start, period, length in _maximal_pairs(places.tolist(), shared.tolist(), left.tolist(), least, min_exponent - 1):
        if period + length >= min_length:
            # Multiples of the period give the same stretch.
            stretch = (start, period + length)
            shortest[stretch] = min(period, shortest.get(stretch, period))
    if not shortest:
        return none
    found = np.array([(start, length, period) for (start, length), period in shortest.items()], np.int64)
    start = kept[found[:, 0]]
    found = np.column_stack([text[start], start - words.bounds[text[start]], found[:, 1:]])
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts with one space between words and only the first period of each run."""
    first = words.bounds[runs[:, 0]] + runs[:, 1]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, first + runs[:, 3], 1)
    np.add.at(depth, first + runs[:, 2], -1)
    kept = np.cumsum(depth[:-1]) == 0
    sizes = np.diff(words.ends, prepend=0) + 1
    spaced = np.insert(words.letters, words.ends, 32)
    # The last word kept of each text has no space after it.
    last = np.maximum.accumulate(np.where(kept, np.arange(len(words)), -1)) if len(words) else np.zeros(0, np.int64)
    full = words.bounds[1:] > words.bounds[:-1]
    keep = np.repeat(kept, sizes)
    stops = np.cumsum(sizes)
    keep[stops[last[words.bounds[1:][full] - 1]] - 1] = False
    size = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], stops])[words.bounds]]
    buffers = [None, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(spaced[keep])]
    return pa.Array.from_buffers(pa.string(), len(words.bounds) - 1, buffers)


def periodic_runs(docs: DataFrame, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Runs of every row of ``docs (doc_id, text)``, and the text without their repetitions.

    Columns: doc_id, text_key, n_words, runs, collapsed. Words are separated by ASCII white
    space and compared exactly. ``runs`` lists ``(start, length, period)`` by start, then period;
    start is a word's number from 0, and period is the smallest one. A run has at least
    ``min_length`` words and ``min_exponent`` (3 or more) periods. ``collapsed`` joins by one space the words that aren't in
    any run after its first period. Null and empty texts have no words and an empty
    ``collapsed``. Repeated rows are all returned; other columns are ignored.
    """
    if min_exponent < 3:
        raise ValueError("min_exponent must be 3 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                found = find_runs(words, min_length, min_exponent)
                columns = [pa.array(found[:, i]) for i in (1, 2, 3)]
                offsets = np.searchsorted(found[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(words.bounds)), runs, _collapsed(words, found)],
                    ["doc_id", "text_key", "n_words", "runs", "collapsed"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {id_type}, text_key long, n_words long, runs {RUN_TYPE}, collapsed string")
