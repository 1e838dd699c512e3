"""Counting tokens with finite-state machines compiled from a byte-level BPE tokenizer.

Two deterministic machines do the work, both as table look-ups over many positions at once:

* The split machine reads characters and marks where the tokenizer starts a new
  word. The text is cut into chunks of fixed length. Each chunk first gives a map from every
  possible start state to its end state; a parallel prefix scan composes these
  maps, which yields the true start state of every chunk.
* The word machine reads the bytes of a word. Its transitions carry the number of
  tokens they add (or take back, when a byte merges tokens). Its states are compiled when
  texts first reach them and kept for later texts. A very long word is cut into chunks that are read side by
  side, each from every state in which it may start; the same prefix scan then finds the true ones.

The word machine rests on a property of BPE: a sequence of tokens is what the
tokenizer makes of its bytes exactly when it makes each two neighbouring tokens of
theirs. So the reading of every prefix ends in one certain token, and a state only
needs to know the tokens that may still grow.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.byte_bpe import WHITE_SPACE, byte_signs
from hostlens.llm.rows import once_per_worker

if TYPE_CHECKING:
    from tokenizers import Tokenizer

PART_CHARS = 1 << 21
CHUNK = 128
KEPT_STATES = 1 << 18
LONG_WORD = 1 << 13
WORD_CHUNK, WARM_UP = 1 << 10, 1 << 6

# Characters as the split machine sees them. A white-space character is "last" when a visible one follows.
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, LAST_WHITE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
UNKNOWN = 255
#: English suffixes that the tokenizer splits off together with the apostrophe before them.
SHORT_SUFFIXES, LONG_SUFFIXES = ("s", "t", "m", "d"), ("re", "ve", "ll")

# What the machine has just read. PREFIX is a single space that belongs to the next word.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, PREFIX, ONE_MORE, TWO_MORE = range(8)


def _split_table() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a word starts here", by state and symbol."""
    after = np.zeros((8, 8), np.uint8)
    starts = np.ones((8, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE: IN_WHITE, LAST_SPACE: PREFIX, LAST_WHITE: START}
    for state in range(8):
        for symbol, run in runs.items():
            after[state, symbol] = run
            starts[state, symbol] = state not in (run, PREFIX)
        # White space before the last of its run stays together; the last one starts anew.
        starts[state, [LAST_SPACE, LAST_WHITE]] = True
        for symbol, left in ((SHORT_SUFFIX, ONE_MORE), (LONG_SUFFIX, TWO_MORE)):
            inside = state in (IN_OTHER, PREFIX)  # the apostrophe continues a run of signs
            after[state, symbol] = IN_OTHER if inside else left
            starts[state, symbol] = not inside
    after[TWO_MORE, LETTER], starts[TWO_MORE, LETTER] = ONE_MORE, False
    after[ONE_MORE, LETTER], starts[ONE_MORE, LETTER] = START, False
    return after, starts


def character_kinds(tokenizer: Tokenizer, points: list[int]) -> list[int]:
    """LETTER, NUMBER, OTHER or SPACE (any white space) for each code point, as the tokenizer's library has them.

    A letter doesn't start a word after a letter, and a number doesn't start one before a digit.
    """
    probe = "".join(f"x{chr(c)}1{chr(c)}\n\n" for c in points)
    starts = {start for _, (start, _) in tokenizer.pre_tokenizer.pre_tokenize_str(probe)}

    def kind(at: int, character: str) -> int:
        if re.match(f"[{WHITE_SPACE}]", character):
            return SPACE
        return LETTER if at + 1 not in starts else NUMBER if at + 2 not in starts else OTHER

    return [kind(6 * i, chr(c)) for i, c in enumerate(points)]


def compose_maps(maps: np.ndarray) -> np.ndarray:
    """Prefix scan of state maps: row ``i`` leads from a start state through chunks 0 to ``i``."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    return maps


class SplitMachine:
    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._after, self._starts = (table.ravel() for table in _split_table())

    def _symbols(self, codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
        symbols = self._kinds[codes]
        if (unknown := symbols == UNKNOWN).any():
            points = np.unique(codes[unknown])
            self._kinds[points] = character_kinds(self._tokenizer, points.tolist())
            symbols = self._kinds[codes]
        white = symbols == SPACE
        white[:-1] &= symbols[1:] != SPACE
        white[borders] = True
        last = np.flatnonzero(white)
        symbols[last] = np.where(codes[last] == ord(" "), LAST_SPACE, LAST_WHITE)
        quotes = np.flatnonzero(codes == ord("'"))  # a border follows each, so there is a next character
        near, far = codes[quotes + 1], codes[np.minimum(quotes + 2, len(codes) - 1)]
        for suffix in SHORT_SUFFIXES:
            symbols[quotes[near == ord(suffix)]] = SHORT_SUFFIX
        for first, second in LONG_SUFFIXES:
            symbols[quotes[(near == ord(first)) & (far == ord(second))]] = LONG_SUFFIX
        return symbols

    def word_starts(self, codes: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Whether a word starts at each character. ``borders`` has the positions of the line breaks that end texts."""
        chunks = -(-len(codes) // CHUNK)
        lanes = np.zeros(chunks * CHUNK, np.uint8)
        lanes[: len(codes)] = self._symbols(codes, borders)
        lanes = np.ascontiguousarray(lanes.reshape(chunks, CHUNK).T)
        maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
        for symbols in lanes:
            maps = self._after[maps * 8 + symbols[:, None]]
        states = np.full(chunks, START, np.uint8)
        states[1:] = compose_maps(maps)[:-1, START]
        marks = np.empty((CHUNK, chunks), bool)
        for at, symbols in enumerate(lanes):
            keys = states * 8 + symbols
            marks[at], states = self._starts[keys], self._after[keys]
        return marks.T.ravel()[: len(codes)]


class WordMachine:
    """Counts the tokens of words. A transition holds the next state and the change in tokens.

    Most states lie within rare words and only ever read one byte. That transition is kept in a list of its own, so only
    states that read several bytes take up a row for all 256.
    """

    SHIFT = 64  # the change lies between -SHIFT / 2 and SHIFT / 2

    def __init__(self, tokenizer: Tokenizer) -> None:
        signs = byte_signs()
        self._merge = tokenizer.model.tokenize
        self._children: list[dict[int, int]] = [{}]
        self._token: list[str | None] = [None]  # a node's token, where one ends
        for token in tokenizer.get_vocab(with_added_tokens=False):
            if all(sign in signs for sign in token):
                node = 0
                for sign in token:
                    following = self._children[node].setdefault(signs[sign], len(self._children))
                    if following == len(self._children):
                        self._children.append({})
                        self._token.append(None)
                    node = following
                self._token[node] = token
        self._fits: dict[tuple[str, str], bool] = {}
        self._restart([])

    def _restart(self, kept: list) -> None:
        """Forget all states but the start state and ``kept``."""
        start = ((0, "", 0),)
        self._states = list(dict.fromkeys([start, *kept]))
        self._numbers = {state: n for n, state in enumerate(self._states)}
        self._room = max(KEPT_STATES, 2 * len(self._states))
        # 0 is not compiled yet. Only parts that are used take up memory.
        self._first = np.zeros(self._room, np.int64)  # a state's first transition, with its byte in the last 8 bits
        self._row = np.zeros(self._room, np.int32)  # where the state's other transitions are; row 0 stays empty
        self._rows = 1
        self._table = np.zeros(256 * (self._room + 1), np.int32)  # by row, then byte

    def _neighbours(self, first: str, second: str) -> bool:
        """Whether the tokenizer reads the two tokens' bytes as these two tokens."""
        if not first:
            return True
        if (fits := self._fits.get((first, second))) is None:
            if len(self._fits) > 2_000_000:
                self._fits.clear()
            fits = self._fits[first, second] = [t.value for t in self._merge(first + second)] == [first, second]
        return fits

    def _compile(self, number: int, byte: int) -> None:
        """Fill in one transition. A state lists ``(trie node, token before it, tokens up to there)`` of all open tokens."""
        opened, best = [], None
        for node, before, count in self._states[number]:
            if (node := self._children[node].get(byte)) is not None:
                opened.append((node, before, count))
                token = self._token[node]
                if best is None and token and self._neighbours(before, token):
                    best = token, count + 1
        token, change = best
        state = (*((n, b, c - change) for n, b, c in opened if self._children[n]), (0, token, 0))
        if (following := self._numbers.get(state)) is None:
            following = self._numbers[state] = len(self._states)
            self._states.append(state)
        transition = following * self.SHIFT + change + self.SHIFT // 2
        if not self._first[number]:
            self._first[number] = transition << 8 | byte
            return
        if not self._row[number]:
            self._row[number] = self._rows
            self._rows += 1
        self._table[self._row[number] * 256 + byte] = transition

    def _transitions(self, states: np.ndarray, read: np.ndarray) -> np.ndarray:
        """The transition of each state for the byte it reads; 0 where it is not compiled yet."""
        first = self._first[states]
        found = first >> 8
        other = np.flatnonzero((first & 255) != read)
        found[other] = self._table[self._row[states[other]].astype(np.int64) * 256 + read[other]]
        return found

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word ``data[start : start + length]``."""
        long = lengths > LONG_WORD
        if not long.any():
            return self._read(data, starts, lengths)[0]
        counts = np.empty(len(starts), np.int64)
        counts[~long] = self._read(data, starts[~long], lengths[~long])[0]
        for word in np.flatnonzero(long):
            counts[word] = self._count_long(data[starts[word] : starts[word] + lengths[word]])
        return counts

    def _read(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: list | None = None
    ) -> tuple[np.ndarray, list]:
        """Tokens that each stretch adds, and the states it ends in if ``states`` has those it starts in.

        All stretches advance together, byte by byte.
        """
        order = np.argsort(-lengths.astype(np.int16), kind="stable")  # none is longer than LONG_WORD
        at, ends = starts[order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        now, tokens = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        if states is not None:
            if len(self._states) + len(states) > self._room:
                self._restart(states)
            for state in states:
                if state not in self._numbers:
                    self._numbers[state] = len(self._states)
                    self._states.append(state)
            now = np.array([self._numbers[states[i]] for i in order.tolist()], np.int64)
        for step, active in enumerate(ends):
            read = data[at[:active] + step].astype(np.int64)
            found = self._transitions(now[:active], read)
            if (missing := np.flatnonzero(found == 0)).size:
                keys = np.unique(read[missing] * self._room + now[missing])
                if len(self._states) + len(keys) > self._room:
                    used = now[:active] if states is None else now
                    live, which = np.unique(used, return_inverse=True)
                    live = [self._states[s] for s in live.tolist()]
                    self._restart(live)
                    used[:] = np.array([self._numbers[s] for s in live])[which]
                    keys = np.unique(read * self._room + now[:active])
                for key in keys.tolist():
                    self._compile(key % self._room, key // self._room)
                found = self._transitions(now[:active], read)
            tokens[:active] += found % self.SHIFT - self.SHIFT // 2
            now[:active] = found // self.SHIFT
        counts = np.empty_like(tokens)
        counts[order] = tokens
        if states is None:
            return counts, []
        last = np.empty_like(now)
        last[order] = now
        return counts, [self._states[s] for s in last.tolist()]

    def _count_long(self, word: np.ndarray) -> int:
        """Tokens of one word, from maps of its chunks: start state to end state and tokens."""
        borders = np.arange(0, len(word), WORD_CHUNK)
        sizes = np.diff(borders, append=len(word))
        # A few bytes usually settle the state, so those before a chunk say how it is likely to start.
        start = self._states[0]
        warm = borders[1:] - WARM_UP
        _, likely = self._read(word, warm, np.full(len(warm), WARM_UP), [start] * len(warm))
        pending = list(enumerate([start, *likely]))
        places: list[dict] = [{} for _ in borders]  # the start states of each chunk, numbered
        for chunk, state in pending:
            places[chunk][state] = 0
        steps: list[tuple[int, int, int, int]] = []
        while pending:
            chunks = np.array([chunk for chunk, _ in pending])
            tokens, ends = self._read(word, borders[chunks], sizes[chunks], [state for _, state in pending])
            reached = []
            for (chunk, state), added, end in zip(pending, tokens.tolist(), ends):
                following = places[chunk + 1] if chunk + 1 < len(places) else {end: 0}
                if end not in following:
                    following[end] = len(following)
                    reached.append((chunk + 1, end))
                steps.append((chunk, places[chunk][state], following[end], added))
            pending = reached
        maps = np.zeros((len(places), max(map(len, places))), np.int64)
        added = np.zeros_like(maps)
        chunk, before, after, tokens = np.array(steps).T
        maps[chunk, before], added[chunk, before] = after, tokens
        true = np.append(0, compose_maps(maps)[:-1, 0])
        return int(added[np.arange(len(added)), true].sum())


class TokenCounter:
    """Counts the tokens of texts, for byte-level BPE tokenizers with the usual split pattern."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        described = json.loads(tokenizer_json)
        split = described["pre_tokenizer"] or {}
        if described["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("not a byte-level BPE tokenizer with the usual split pattern")
        special = [re.escape(t["content"]) for t in described["added_tokens"]]
        del described  # the parsed vocabulary takes more memory than the tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = re.compile("|".join(special)) if special else None
        self._cut = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")
        self._split, self._words = SplitMachine(tokenizer), WordMachine(tokenizer)

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of bounded length, cut where white space begins: no token spans that border."""
        at = 0
        while at < len(text):
            cut = self._cut.search(text, at + PART_CHARS)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text. A special token's string counts as that token; null has none."""
        totals = np.zeros(len(texts), np.int64)
        parts: list[str] = []
        owners: list[int] = []
        size = 0
        for owner, text in enumerate(texts):
            plain = [text or ""]
            if self._special and text and self._special.search(text):
                plain = self._special.split(text)
                totals[owner] += len(plain) - 1
            for part in (p for whole in plain for p in self._parts(whole)):
                parts.append(part)
                owners.append(owner)
                size += len(part) + 1
                if size >= PART_CHARS:
                    np.add.at(totals, owners, self._count_parts(parts))
                    parts, owners, size = [], [], 0
        if parts:
            np.add.at(totals, owners, self._count_parts(parts))
        return totals

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        joined = "\n".join([*parts, ""])
        borders = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = self._split.word_starts(np.frombuffer(joined.encode("utf-32-le"), "<u4"), borders)
        data = np.frombuffer(joined.encode(), np.uint8)
        characters = np.flatnonzero((data & 0xC0) != 0x80)  # where each character's bytes begin
        words = characters[starts]
        counts = self._words.count(data, words, np.diff(words, append=len(data)))
        is_border = np.zeros(len(data), bool)
        is_border[characters[borders]] = True
        is_border = is_border[words]
        return np.bincount(np.cumsum(is_border)[~is_border], counts[~is_border], len(parts)).astype(np.int64)


def token_count(spark: SparkSession, tokenizer_path: str, text: str = "text") -> Column:
    """The number of tokens of a text column, for use among other columns; 0 for null."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = once_per_worker(("counter", hash(tokenizer.value)), lambda: TokenCounter(tokenizer.value))
        return pd.Series(counter.count(texts.tolist()))

    return count(F.col(text))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs (doc_id, text)``; a null text has 0 of both.

    ``tokenizer_path`` names a file of the ``tokenizers`` library, read where the job is
    started. No tokens are added at the ends. Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = once_per_worker(("counter", hash(tokenizer.value)), lambda: TokenCounter(tokenizer.value))
        for batch in batches:
            yield batch.assign(n_tokens=counter.count(batch.pop("text").tolist()))

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return sized.mapInPandas(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
