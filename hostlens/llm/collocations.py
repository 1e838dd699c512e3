"""Phrases whose words occur together far more often than apart.

The counts of all phrases are the node totals of a suffix tree over the words,
cut off at the depth of the longest phrase and where a phrase gets too rare. The
tree is never built whole. It is partitioned by word prefixes: a first pass counts
words, prefixes are dealt to groups that fit in a memory budget, and a prefix that
is too frequent for one group is dealt by two words instead of one. Each group then
sorts its own suffixes and adds up their counts, so that a node's total is the number
of times its phrase occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.membership import digest_filter, may_hold
from hostlens.llm.rows import stored
from hostlens.llm.words import Words, byte_class, slices, split_words
from hostlens.workspace import new_run

SEPARATORS = b"\x20\x09"
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
WORD_BYTES = byte_class(SEPARATORS + PIECE_ENDS)
#: Bytes of text whose equal suffixes are merged before the shuffle.
SLICE_BYTES = 4 << 20
#: Suffixes that one group may hold, counted before equal ones are merged.
GROUP_SUFFIXES = 20_000_000


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and count of each distinct key."""
    _, first, count = np.unique(keys, return_index=True, return_counts=True)
    return first, count


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)``, summed per slice of texts only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                words = split_words(part.column("text"), WORD_BYTES, fold_case=True)
                lang = part.column("lang").dictionary_encode()
                coded = words.array().dictionary_encode()
                of_word = lang.indices.to_numpy()[words.text_of()].astype(np.int64)
                first, count = _counted(of_word * len(words) + coded.indices.to_numpy())
                columns = [lang.dictionary.take(pa.array(of_word[first])), words.array().take(pa.array(first)).cast(pa.string()), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    return docs.mapInArrow(run, "lang string, word string, n long")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """Words of slices of ``(lang, text)``, their languages, and which words another follows in its piece, with the pair's digest."""
    import xxhash

    for batch in batches:
        for part in slices(batch, max_bytes=SLICE_BYTES):
            words = split_words(part.column("text"), WORD_BYTES, fold_case=True)
            if len(words) < 2:
                continue
            text = words.text_of()
            lang = part.column("lang").dictionary_encode()
            seeds = np.fromiter((xxhash.xxh64_intdigest(x) | 1 for x in lang.dictionary.to_pylist()), np.uint64)
            coded = words.array().dictionary_encode()
            digests = np.fromiter((xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
            digests = digests[coded.indices.to_numpy()]
            ends = np.flatnonzero(np.isin(words.data, np.frombuffer(PIECE_ENDS, np.uint8)))
            piece = np.searchsorted(ends, words.starts)
            joined = (piece[:-1] == piece[1:]) & (text[:-1] == text[1:])
            pairs = (digests[:-1] * np.uint64(0x9E3779B97F4A7C15) + digests[1:]) * seeds[lang.indices.to_numpy()[text[1:]]]
            yield words, lang, joined, pairs ^ (pairs >> np.uint64(32))


def _pair_counts(docs: DataFrame) -> DataFrame:
    """``(digest, n)`` of all pairs of neighbouring words, summed per slice of texts only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, joined, pairs in _parts(batches):
            digest, count = np.unique(pairs[joined], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), pa.array(count)], ["digest", "n"])

    return docs.mapInArrow(run, "digest long, n long")


def _leaves(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Suffixes ``(lang, first, second, third, n)``, summed per slice of texts only.

    A suffix ends with its piece or where the next pair can't be frequent: ``third`` is then ''. Those of one
    word are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, joined, pairs in _parts(batches):
            joined &= may_hold(frequent, pairs)
            text = words.array()
            code = text.dictionary_encode().indices.to_numpy().astype(np.int64)
            of_word = lang.indices.to_numpy()[words.text_of()].astype(np.int64)
            two = np.flatnonzero(joined)
            three = np.append(joined, False)[two + 1]
            size = len(words) + 1
            heads = np.unique((of_word[two] * size + code[two]) * size + code[two + 1], return_inverse=True)[1]
            third = np.where(three, code[np.minimum(two + 2, len(code) - 1)] + 1, 0)
            first, count = _counted(heads * size + third)
            place = two[first]
            last = text.take(pa.array(np.minimum(place + 2, len(words) - 1)))
            columns = [text.take(pa.array(place)), text.take(pa.array(place + 1)), pc.if_else(pa.array(three[first]), last, "")]
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(of_word[place])), *(c.cast(pa.string()) for c in columns), pa.array(count)],
                ["lang", "first", "second", "third", "n"],
            )

    return docs.mapInArrow(run, "lang string, first string, second string, third string, n long")


def _phrase_counts(leaves: DataFrame, large: DataFrame, groups: int, min_count: int) -> DataFrame:
    """Nodes ``(lang, first, second, third, a, head)`` that occur ``min_count`` times; head counts the first two words.

    ``large (lang, word)`` has the prefixes that are dealt by two words, fewer than there are groups.
    """
    dealt = leaves.join(F.broadcast(large.withColumn("is_large", F.lit(True))), (F.col("lang") == F.col("large_lang")) & (F.col("first") == F.col("word")), "left")
    prefix = F.xxhash64("lang", "first", F.when(F.col("is_large"), F.col("second")))
    dealt = dealt.select(F.pmod(prefix, F.lit(groups)).alias("part"), *leaves.columns).repartition(groups, "part")
    # All that follows keeps to the groups, so nothing is shuffled again.
    leaf = dealt.groupBy("part", "lang", "first", "second", "third").agg(F.sum("n").alias("n"))
    node = Window.partitionBy("part", "lang", "first", "second").orderBy("third")
    whole = node.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    leaf = leaf.select("*", F.sum("n").over(whole).alias("head"), (F.row_number().over(node) == 1).alias("opens"))
    own = F.struct("third", F.col("n").alias("a"))
    inner = F.struct(F.lit("").alias("third"), F.col("head").alias("a"))
    nodes = F.array(F.when(F.col("third") != "", own), F.when(F.col("opens"), inner))
    found = leaf.where(F.col("head") >= min_count).select("lang", "first", "second", "head", F.explode(nodes).alias("node"))
    return found.where(F.col("node.a") >= min_count).select("lang", "first", "second", "node.third", "node.a", "head")


def _score(a: str, l: str, r: str) -> Column:
    """floor(1000000 a a / (l r)), exact for counts of up to 16 digits; at most 1000000, as a is at most l and r."""
    big = {name: f"cast({name} AS decimal(16, 0))" for name in (a, l, r)}
    return F.expr(f"(1000000 * ({big[a]} * {big[a]})) div ({big[l]} * {big[r]})")


def collocations(
    docs: DataFrame, min_count: int = 10, top: int = 2000, cover_percent: int = 50, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """The phrases of two and three words that hold together best, per language of ``docs (text, lang)``.

    Columns: lang, rank, phrase, a, l, r, n, score. Texts are cut into pieces at punctuation and line ends and
    pieces into words at spaces and tabs; A-Z are lower-cased. ``a`` counts the phrase and ``n`` all words of
    the language. A phrase is scored at its weakest cut, whose parts occur ``l`` and ``r`` times:
    floor(1000000 a a / (l r)). Phrases within a longer one that has ``cover_percent`` of their count are left out. Each
    language has its first ``top`` phrases by score, count and phrase. A null text has no words, a null lang
    is 'und', repeated rows count again, and other columns are ignored.
    """
    run = new_run(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = stored(_word_counts(texts).groupBy("lang", "word").agg(F.sum("n").alias("n")), run.path("words"))
    frequent = stored(words.where(F.col("n") >= min_count), run.path("frequent"))
    total = frequent.agg(F.sum("n")).first()[0] or 0
    groups = max(total // group_suffixes + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    large = frequent.where(F.col("n") > max(total // groups, 1)).select(F.col("lang").alias("large_lang"), "word")
    pairs = _pair_counts(texts).groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    known = digest_filter(stored(pairs.select("digest"), run.path("pairs")))

    nodes = stored(_phrase_counts(_leaves(texts, known), large, groups, min_count), run.path("phrases"))
    pairs = nodes.where("third = ''").select("lang", "first", "second", "a")
    triples = nodes.where("third <> ''")

    def count_of(word: str, name: str) -> DataFrame:
        return frequent.select("lang", F.col("word").alias(word), F.col("n").alias(name))

    # A candidate lies in the longer phrases that begin or end with it.
    longer = triples.select("lang", "first", "second", "a").unionByName(
        triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a")
    )
    longest = longer.groupBy("lang", "first", "second").agg(F.max("a").alias("longer"))
    two = (
        pairs.join(longest, ["lang", "first", "second"], "left")
        .where(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))
        .join(count_of("first", "l"), ["lang", "first"])
        .join(count_of("second", "r"), ["lang", "second"])
        .select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score"))
    )
    tail = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("r1"))
    three = (
        triples.join(tail, ["lang", "second", "third"])
        .join(count_of("first", "l1"), ["lang", "first"])
        .join(count_of("third", "r2"), ["lang", "third"])
        .withColumn("score1", _score("a", "l1", "r1"))
        .withColumn("score2", _score("a", "head", "r2"))
    )
    early = F.col("score1") <= F.col("score2")
    three = three.select(
        "lang",
        F.concat_ws(" ", "first", "second", "third").alias("phrase"),
        "a",
        F.when(early, F.col("l1")).otherwise(F.col("head")).alias("l"),
        F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"),
        F.least("score1", "score2").alias("score"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
