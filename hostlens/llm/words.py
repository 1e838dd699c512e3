"""Words of many texts at once, as Arrow and NumPy arrays.

Words are the longest stretches of bytes of a class, which holds every byte
from 0x80 on, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 8 << 20


def byte_class(separators: bytes) -> np.ndarray:
    """The class of all bytes but ``separators``."""
    found = np.ones(256, bool)
    found[list(separators)] = False
    return found


#: Everything but ASCII white space.
NOT_SPACE = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """``letters[ends[i - 1]:ends[i]]`` is word i; text t has the words ``bounds[t]`` up to ``bounds[t + 1]``."""

    letters: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # place of each word's first byte in the joined texts
    stops: np.ndarray  # place after its last byte
    data: np.ndarray  # the joined texts

    def __len__(self) -> int:
        return len(self.ends)

    def array(self) -> pa.Array:
        """The words as an Arrow string array."""
        offsets = np.concatenate([[0], self.ends]).astype(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers)

    def text_of(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold_case: bool = False) -> Words:
    """The words of ``texts``; null has none. ``fold_case`` lower-cases A-Z."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if fold_case:
        data = _FOLD[data]
    inside = word_bytes[data]
    # A word ends where the next byte is outside or belongs to the next text.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    stops = np.flatnonzero(before & (~after | edge))
    return Words(data[inside], np.cumsum(stops - starts), np.searchsorted(starts, offsets), starts, stops, data)


def slices(batch: pa.RecordBatch, text: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts have at most ``max_bytes`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    at = 0
    while at < len(batch):
        used = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, used + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        at = end
