"""Packing documents into training sequences of a fixed length.

A document longer than a sequence fills whole sequences first. What remains is
packed first-fit decreasing: pieces from long to short, each into the first
sequence with room for it. A tournament tree over the free room finds that
sequence without looking at the others. Documents are dealt into groups at
random, and every group is packed on its own, so groups run in parallel.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.byte_bpe import TextEncoder
from hostlens.llm.rows import once_per_worker

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 2000
GROUP_BYTES = 1 << 24


def first_fit_decreasing(sizes: Iterable[int], capacity: int, owners: Sequence[Hashable] | None = None) -> list[int]:
    """The bin of each size, in the order given. Sizes are at most ``capacity``.

    Items of equal size and equal owner never share a bin; each takes the first one with room after the last of them.
    """
    sizes = list(sizes)
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[1] is the root; a node holds the larger room of its two children
    bins = [0] * len(sizes)
    last: dict[tuple[int, Hashable], int] = {}
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        node = 1
        if owners is not None:
            key = sizes[item], owners[item]
            if key in last:
                # Bins up to the last copy's are full or hold a copy. Climb to the first subtree after it that has room.
                node = last[key] + leaves
                while node % 2 or room[node + 1] < sizes[item]:
                    node //= 2
                node += 1
        while node < leaves:
            node *= 2
            if room[node] < sizes[item]:
                node += 1
        bins[item] = node - leaves
        if owners is not None:
            last[key] = bins[item]
        room[node] -= sizes[item]
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    sequence_tokens: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pieces of all documents with their places in training sequences.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers`` library,
    read where the job is started. A document is its text's ids and ``end_id``; a null text
    is empty. Columns: doc_id, start (tokens of the document before the piece),
    length, doc_tokens, sequence_id, offset (place in the sequence), ids (binary,
    little-endian unsigned 32-bit). Other columns are ignored.

    Repeated rows are packed each time, never two of them into one sequence. Rows are dealt into
    groups by their place in ``docs``, which therefore should be a stored table: a task that is run again must
    find them in the same order. On average, a group holds at most ``group_documents`` and ``group_bytes``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-rows // group_documents), -(-size // group_bytes))
    end = np.array([end_id], "<u4").tobytes()

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        encoder = once_per_worker(("encoder", len(tokenizer.value), hash(tokenizer.value)), lambda: TextEncoder(tokenizer.value))
        pieces, owners = [], []
        first_id = int(group["group"].iloc[0]) << 32
        # Sorted, so that a task that is run again makes the same sequences.
        for doc_id, text in group.sort_values("draw")[["doc_id", "text"]].itertuples(index=False):
            ids = encoder.encode(text) + end
            total = len(ids) // 4
            for start in range(0, total, sequence_tokens):
                part = ids[4 * start : 4 * (start + sequence_tokens)]
                pieces.append([doc_id, start, len(part) // 4, total, part])
                owners.append((str(doc_id), text))
        bins = first_fit_decreasing([p[2] for p in pieces], sequence_tokens, owners)
        used: dict[int, int] = {}
        for piece, sequence in zip(pieces, bins):
            piece += [first_id + sequence, used.get(sequence, 0)]
            used[sequence] = piece[-1] + piece[2]
        return pd.DataFrame(pieces, columns=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    dealt = docs.select("doc_id", "text", F.xxhash64(F.monotonically_increasing_id()).alias("draw"))
    dealt = dealt.withColumn("group", F.pmod("draw", F.lit(groups)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    return dealt.groupBy("group").applyInPandas(pack, schema)
