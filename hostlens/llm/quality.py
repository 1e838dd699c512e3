"""Document quality by weak supervision.

Rules look at one property of a text each and vote "good" or "bad", or abstain. How far
each vote can be trusted is learned from the whole corpus without labels: expectation-maximisation
alternates between the chance that a document is good, given its votes, and how often each rule
votes either way on good and on bad documents. A document is kept by its posterior
probability, so one doubtful rule doesn't drop it, and one telling rule can.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.rows import stored
from hostlens.workspace import new_run

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
PART_CHARS = 1 << 21
GOOD, BAD = 1, -1

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _share(name: str) -> Column:
    return F.col(name) / F.greatest(F.col("n_words"), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """By name: when the rule votes good and when it votes bad. Neither: it abstains."""
    length = _share("word_chars")
    return {
        "symbols": (_share("n_symbols") < 0.02, _share("n_symbols") > 0.2),
        "marked_words": (_share("n_marks") < 0.02, _share("n_marks") > 0.15),
        "letters": (F.col("n_letters") > 0.9 * F.col("word_chars"), F.col("n_letters") < 0.82 * F.col("word_chars")),
        "shouting": (_share("n_shouted") < 0.05, _share("n_shouted") > 0.5),
        "repeated_lines": (F.col("n_dup_lines") <= 0.1 * F.col("n_lines"), F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        "word_length": (length.between(3, 10), (length < 2) | (length > 15)),
        "sentences": (_share("n_stops").between(0.01, 0.5), (F.col("n_words") >= 50) & (F.col("n_stops") == 0)),
    }


def count_texts(texts: list[str]) -> pd.DataFrame:
    """n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines and n_repeat_words of each text."""
    words, owner, rows = [], [], []
    for number, text in enumerate(texts):
        own = _WORD.findall(text)
        lines = [line for line in text.split("\n") if _WORD.search(line)]
        symbols = sum(map(text.count, "#*$%&|<>"))
        rows.append((len(own), len("".join(own)), symbols, len(lines), len(lines) - len(set(lines))))
        words += own
        owner.append(np.full(len(own), number))
    found = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"], dtype="int64")
    return found.assign(n_repeat_words=_repeated(words, np.concatenate([[], *owner]).astype(np.int64), len(texts)))


def _repeated(words: list[str], owner: np.ndarray, texts: int) -> np.ndarray:
    """Words of each text that lie in a window of five which the text has twice or more.

    Windows get numbers by naming pairs: words, then two words, four, and five.
    """
    if len(words) < WINDOW:
        return np.zeros(texts, np.int64)

    def name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pd.factorize(left * (right.max() + 1) + right)[0]

    one = pd.factorize(np.array(words, object))[0]
    two = name(one[:-1], one[1:])
    four = name(two[:-2], two[2:])
    inside = np.flatnonzero(owner[: 1 - WINDOW] == owner[WINDOW - 1 :])
    if not len(inside):
        return np.zeros(texts, np.int64)
    five = name(name(four[:-1], one[4:])[inside], owner[inside])
    again = inside[np.bincount(five)[five] > 1]
    covered = np.zeros(len(words), bool)
    for shift in range(WINDOW):
        covered[again + shift] = True
    return np.bincount(owner[covered], minlength=texts)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts the rules look at, for every row of ``docs (doc_id, text)``; null is an empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("text").tolist()
            part = np.cumsum([len(t) for t in texts]) // PART_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
            counts = [count_texts(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
            if counts:
                yield pd.concat([batch.reset_index(drop=True), pd.concat(counts, ignore_index=True)], axis=1)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(r"\p{Lu}{2,}")).cast("long").alias("n_shouted"),
        F.regexp_count(text, F.lit(r"[.?!]+")).cast("long").alias("n_stops"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]+")).cast("long").alias("n_marks"),
        F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")).cast("long").alias("n_letters"),
        text.alias("text"),
    )
    counted = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {id_type}, n_shouted long, n_stops long, n_marks long, n_letters long, {counted}")


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], steps: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Learn from ``(votes, documents)`` how much each vote says.

    Returns the log odds of a good document before any vote, and for each rule what its
    vote adds to them. Starts from the view that a document without a bad vote is good.
    """
    if not patterns:
        return 0.0, []
    votes = np.array([v for v, _ in patterns])
    weight = np.array([n for _, n in patterns], float)
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(steps):
        prior = (weight @ good + 1) / (weight.sum() + 2)
        start = math.log(prior / (1 - prior))
        says = []
        for vote in votes.T:
            chances = {
                v: [(weight[vote == v] @ side[vote == v] + 0.1) / (weight @ side + 0.3) for side in (good, 1 - good)]
                for v in (GOOD, 0, BAD)
            }
            add = {v: math.log(on_good / on_bad) for v, (on_good, on_bad) in chances.items()}
            # A rule is taken to be no worse than chance: its vote never speaks for the other side.
            says.append({GOOD: max(0.0, add[GOOD]), 0: add[0], BAD: min(0.0, add[BAD])})
        odds = start + sum(np.vectorize(s.get)(vote) for s, vote in zip(says, votes.T))
        now = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        done = np.abs(now - good).max() < 1e-9
        good = now
        if done:
            break
    return start, says


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The counts of every document with base_failed, p_good (posterior) and kept.

    ``base_failed`` marks texts under 10 words or with over 20 % of their words in repeated
    windows; they are never kept. Rows with a null text count as empty. Repeated rows are scored each time.
    """
    measured = stored(measure(docs), new_run(docs.sparkSession, "quality").path("counts"))
    votes = {name: F.when(bad, BAD).when(good, GOOD).otherwise(0).alias(name) for name, (good, bad) in rules().items()}
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # At most three votes to the power of the number of rules.
    patterns = measured.where(~failed).groupBy(*votes.values()).count().collect()
    start, says = fit_votes(sorted((tuple(row[:-1]), row[-1]) for row in patterns))
    odds = F.lit(start)
    for vote, adds in zip(votes.values(), says):
        odds = odds + F.when(vote == GOOD, adds[GOOD]).when(vote == BAD, adds[BAD]).otherwise(adds[0])
    p_good = 1 / (1 + F.exp(-odds))
    return measured.withColumns({"base_failed": failed, "p_good": p_good}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )
