"""Language identification in two steps: the family first, then the language within it.

Families are told apart by linear support vector machines over character
n-grams, and so are the languages inside the predicted family, one machine for
each pair. Closely related languages are therefore separated by weights learned
from those two languages alone.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hostlens.llm.rows import once_per_worker, stored
from hostlens.workspace import new_run

UNDETERMINED = "und"
FEATURES = 4096
TRAIN_PER_LANGUAGE = 400
#: Training rows are held in memory together, so many languages share this number.
TRAIN_ROWS = 16_000
#: Even one-word texts in learned languages rarely score lower; texts in other scripts do.
MIN_SCORE = 0.4

#: ISO 639-1 codes by language family; a code that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
    "indo-aryan": "bn gu hi mr ne pa si ur",
}


def family_of(lang: str) -> str:
    return next((family for family, codes in FAMILIES.items() if lang in codes.split()), lang)


def features(text: str | None) -> np.ndarray | None:
    """Relative frequencies of hashed letter pairs and triples; None without a letter.

    Case is ignored, and everything that isn't a letter counts as a word border.
    """
    letters = once_per_worker("letters", lambda: np.array([chr(c).isalpha() for c in range(0x110000)]))
    counts, found, span = np.zeros(FEATURES), False, 1 << 20
    text = (text or "").lower()
    for at in range(0, len(text), span):
        part = f" {text[max(0, at - 2) : at + span]} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        known = letters[codes]
        found = found or bool(known.any())
        codes = np.where(known, codes, 0).astype(np.uint32)
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
        for grams in (pairs, triples):
            counts += np.bincount(grams >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / counts.sum()) if found else None


@dataclass(frozen=True)
class Machine:
    """A linear machine that prefers ``first`` at a positive margin, else ``second``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


def fit_machine(first: str, second: str, rows: np.ndarray, is_first: np.ndarray, steps: int = 300) -> Machine:
    """Fit a support vector machine (squared hinge loss) by accelerated gradient descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float32)
    target = np.where(is_first, 1.0, -1.0).astype(np.float32)
    share = np.where(is_first, 0.5 / max(1, is_first.sum()), 0.5 / max(1, (~is_first).sum())).astype(np.float32)
    decay, rate = 1e-5, 0.2
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - target * (rows @ ahead))
        moved = ahead - rate * (decay * ahead - 2 * (rows.T @ (share * target * short)))
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    return Machine(first, second, weights[:-1], float(weights[-1]))


@dataclass(frozen=True)
class LanguageModel:
    languages: dict[str, str]
    machines: list[Machine]

    def _choose(self, options: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The option that wins most of its pairs, and how sure its closest pair is."""
        own = {o: [m if o == a else -m for (a, b), m in margins.items() if o in (a, b) and {a, b} <= {*options}] for o in options}
        best = max(options, key=lambda o: (sum(m > 0 for m in own[o]), sum(own[o])))
        return best, 1 / (1 + np.exp(-4 * min(own[best], default=8.0)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """``(language, score)``; the score is 0 to 1. A text without letters is undetermined, with score 0."""
        row = features(text)
        if row is None or not self.languages:
            return UNDETERMINED, 0.0
        margins = {(m.first, m.second): float(row @ m.weights + m.bias) for m in self.machines}
        family, sure = self._choose(sorted({f"family {f}" for f in self.languages.values()}), margins)
        inside = sorted(lang for lang, f in self.languages.items() if f"family {f}" == family)
        lang, surer = self._choose(inside, margins)
        return lang, float(sure * surer)


def fit_languages(docs: DataFrame, train_per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel:
    """Learn from the labelled rows of ``docs (doc_id, text, lang)``.

    At most ``train_per_language`` rows of each language are used, and about ``TRAIN_ROWS`` in all: those with the
    smallest hashed ids. Rows without doc_id are left out; repeated rows count each time.
    """
    spark = docs.sparkSession

    def turn(*within: str) -> Column:
        return F.row_number().over(Window.partitionBy("lang", *within).orderBy(F.xxhash64("doc_id"), "doc_id"))

    labelled = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    # First within parts of the table, so that no task sees all candidates of a common language.
    parts = labelled.withColumn("part", F.spark_partition_id() % 256).withColumn("turn", turn("part"))
    first = parts.where(F.col("turn") <= train_per_language).withColumn("turn", turn())
    first = stored(first.where(F.col("turn") <= train_per_language), new_run(spark, "languages").path("chosen"))
    share = max(1, TRAIN_ROWS // max(1, first.select("lang").distinct().count()))
    chosen = first.where(F.col("turn") <= share).select("doc_id").distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [features(text) for text in batch.pop("text")]
            yield batch.assign(row=[None if r is None else r.astype("<f4").tobytes() for r in rows])

    # The chosen ids are few by the parameter above, so they may be sent to every task.
    texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi").where("lang is not null").select("lang", "text")
    rows = [(r.lang, np.frombuffer(r.row, "<f4")) for r in texts.mapInPandas(run, "lang string, row binary").collect() if r.row]
    seen = Counter(lang for lang, _ in rows)
    languages = {lang: family_of(lang) for lang in sorted(seen)}

    matrix, machines = np.array([row for _, row in rows]), []
    names = np.array([lang for lang, _ in rows])
    families = np.array([f"family {languages[lang]}" for lang in names])
    related = [(a, b, names) for a, b in itertools.combinations(languages, 2) if languages[a] == languages[b]]
    for a, b, of in [*((a, b, families) for a, b in itertools.combinations(sorted({*families}), 2)), *related]:
        among = (of == a) | (of == b)
        machines.append(fit_machine(a, b, matrix[among], of[among] == a))
    return LanguageModel(languages, machines)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of ``docs`` other than text, with lang_pred and score. Only ``text`` is read."""
    kept = docs.drop("text").schema
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column("text")]
            columns = [batch.column(name) for name in kept.names]
            columns += [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(run, schema)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept out of training to measure accuracy; a null id isn't held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_undetermined(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without texts that are in none of the learned languages; columns stay as they are.

    Texts without a letter (null and empty ones, too) go, and so do those that score below ``min_score``. A
    foreign language that looks like a learned one may score higher and stay. Repeated rows are judged alike. A model that has learned no language can't tell, so every text with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return identified.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("row.*")
