"""Token ids from byte-level BPE tokenizers with the usual split pattern, fast for large corpora."""

from __future__ import annotations

import os
import re
from array import array

#: Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CACHED_CHUNKS = 400_000

#: How the tokenizer splits a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: From this character on, two libraries may disagree on which characters are letters.
_AFTER_LATIN = "\u0250"


def byte_signs() -> dict[str, int]:
    """The visible characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow from code point 256 on, in order.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    No token spans the border between a visible character and white space after it, nor that
    between a Latin letter and an ASCII sign after it. So texts are encoded in chunks,
    and chunks seen lately are looked up. New chunks of Latin text go to the faster of two libraries, which
    gives the same ids; all others go to the tokenizer's own.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        signs = byte_signs()
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        added = {t.content: number for number, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(signs[c] for c in token): number for token, number in vocabulary.items() if token not in added}
        fast = tiktoken.Encoding("latin", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        special = re.compile("|".join(map(re.escape, added)) or "(?!)").search

        class Chunks(dict):
            """Lately used chunks; when full, those not used since the last time go."""

            older: dict[str, bytes] = {}

            def __missing__(self, chunk: str) -> bytes:
                ids = self.older.get(chunk)
                if ids is None:
                    if max(chunk) < _AFTER_LATIN and not special(chunk):
                        ids = array("I", fast(chunk)).tobytes()
                    else:
                        ids = array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
                if len(chunk) < 100:
                    if len(self) >= CACHED_CHUNKS // 2:
                        self.older = dict(self)
                        self.clear()
                    self[chunk] = ids
                return ids

        self._chunks = Chunks()
        latin = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f"
        word = f"[{latin}]+(?![{latin}]|[^\\x00-\\x7f{WHITE_SPACE}])"
        self._cut = re.compile(f"[{WHITE_SPACE}]*(?:{word}|[^{WHITE_SPACE}]+)|[{WHITE_SPACE}]+").findall

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._chunks.__getitem__, self._cut(text or "")))
