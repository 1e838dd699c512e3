"""Periodic runs, phrase collocations and benchmark passages against brute-force versions."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from hostlens.llm import collocations, decontamination, periodic_runs
from hostlens.llm.words import slices, split_words

SCHEMA = "doc_id long, text string, lang string, runs string, key string, words string, n string"


def documents(spark, texts, langs=()):
    """Rows with extra columns whose names the operators use themselves."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame([(i, t, l, "r", "k", "w", "n") for i, (t, l) in enumerate(zip(texts, langs))], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_keep_to_their_texts():
    texts = pa.array(["ab", "c  d", None, "", "é ", "ab"])
    words = split_words(texts)
    assert words.array().to_pylist() == ["ab", "c", "d", "é", "ab"]
    assert words.bounds.tolist() == [0, 1, 3, 3, 3, 4, 5]
    assert split_words(texts.slice(1, 3)).array().to_pylist() == ["c", "d"]


def test_slices_hold_long_texts_alone():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 9, "b", None, "c" * 3, "d" * 9, "e"]})
    assert [len(part) for part in slices(batch, max_bytes=4)] == [1, 3, 1, 1]


# periodic runs


def expected_runs(words, min_length, min_exponent):
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end - at + q >= max(min_length, min_exponent * q):
                found.setdefault((at, end - at + q), q)
            at = max(end, at + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("min_length,min_exponent", [(6, 4), (12, 3)])
def test_runs_match_a_search_of_all_periods(spark, min_length, min_exponent):
    draw = random.Random(2)
    texts = [None, "", " \n", "a " * 3000, ("a b " * 40 + "c ") * 12]
    for _ in range(400):
        words = []
        for _ in range(draw.randint(0, 9)):
            block = draw.choices("abcé", k=draw.randint(1, 5))
            words += (block * 8)[: draw.randint(1, 8 * len(block))]
        texts.append(draw.choice([" ", "\t "]).join(words))
    found = periodic_runs.periodic_runs(documents(spark, texts), min_length, min_exponent).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = expected_runs(words, min_length, min_exponent)
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2]))
        repeated = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert row.n_words == len(words)


# phrase collocations


def expected_collocations(texts, langs, min_count, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= count[q]}
        ranked = []
        for p in phrases.keys() - covered:
            a = phrases[p]
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top]):
            rows.append((lang, i + 1, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("group_suffixes", [10, 10**6])
def test_collocations_match_plain_counts(spark, group_suffixes):
    draw = random.Random(4)
    words = ["a", "B", "the", "é", "x\x01", "of", "New York", "zz"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", ", ", "\n"]) for _ in range(draw.randint(0, 80))) for _ in range(200)]
    texts += [None, "", "...", "the of " * 500]
    langs = [draw.choice(["en", "de", None, "und"]) for _ in texts]
    found = collocations.collocations(documents(spark, texts, langs), 10, top=40, group_suffixes=group_suffixes)
    assert sorted(tuple(r) for r in found.collect()) == expected_collocations(texts, langs, 10, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10**15 + 7, 4 * 10**15 + 1, 5 * 10**15 + 3
    df = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert df.select(collocations._score("a", "l", "r")).first()[0] == 1000000 * a * a // (l * r)


# benchmark passages


def expected_hits(texts, items, span_words):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    spans = defaultdict(set)
    for item, text in items:
        words = re.findall(pattern, lower(text))
        size = min(span_words, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            spans[tuple(words[i : i + size])].add("" if item is None else str(item))
    rows = []
    for doc_id, text in enumerate(texts):
        words, hit, found = re.findall(pattern, lower(text)), set(), set()
        for size in {len(span) for span in spans}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in spans:
                    hit.update(range(i, i + size))
                    found |= spans[tuple(words[i : i + size])]
        rows.append((doc_id, len(words), len(hit), sorted(found)))
    return rows


@pytest.fixture(scope="module")
def passages():
    draw = random.Random(6)
    words = [f"w{i}" for i in range(40)] + ["É", "A"]

    def prose(n):
        return draw.choice([" ", "-", "... "]).join(draw.choices(words, k=n))

    items = [(i, prose(draw.choice([1, 3, 8, 9, 10, 11, 30]))) for i in range(12)]
    items += [(None, "no id here"), (3, "w1 w2 w3 w4"), (20, None), (21, "!?"), (11, items[11][1]), (100, items[10][1])]
    texts = [None, "", "..", "w1"]
    for _ in range(150):
        parts = []
        for _ in range(draw.randint(1, 4)):
            taken = re.findall(r"\w+", draw.choice(items)[1] or "")
            start = draw.randint(0, len(taken))
            parts += [prose(draw.randint(0, 20)), " ".join(taken[start : start + draw.randint(0, 30)])]
        texts.append(" ".join(parts).upper() if draw.random() < 0.3 else " ".join(parts))
    return texts, items


def test_contamination_matches_a_comparison_of_all_spans(spark, passages):
    texts, items = passages
    benchmark = spark.createDataFrame([(i, t, "s") for i, t in items], "item_id long, text string, span string")
    found = decontamination.contaminated_documents(documents(spark, texts), benchmark).drop("text_key").collect()
    assert sorted(tuple(r) for r in found) == expected_hits(texts, items, 10)


def test_only_documents_with_benchmark_passages_are_dropped(spark, passages):
    texts, items = passages
    docs = documents(spark, texts)
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in expected_hits(texts, items, 10) if not r[2]]


def test_empty_tables_give_defined_results(spark):
    none, some = documents(spark, []), documents(spark, ["a b c"])
    items = spark.createDataFrame([], "item_id long, text string")
    assert periodic_runs.periodic_runs(none).count() == 0
    assert collocations.collocations(none).count() == 0
    assert decontamination.contaminated_documents(none, items).count() == 0
    assert [r.n_hit for r in decontamination.contaminated_documents(some, items).collect()] == [0]
