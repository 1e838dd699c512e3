"""Duplicates, languages, mixing, packing and token counts against brute-force versions."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from hostlens.llm import exact_dedup, language, mixing, packing, simhash, token_counts
from hostlens.llm.byte_bpe import TextEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id string, key string"


def documents(spark, texts, langs=None, sources=None):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, (langs or {}).get(i), (sources or {}).get(i), len(t or ""), "r", "i", "k") for i, t in texts], SCHEMA
    )


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(5)
    signs = " \n'srevtlmd!?1aé中the²٣Ωx́ß÷\x85  <|.,)(_%"
    made = ["".join(draw.choice(signs) for _ in range(draw.randint(1, 60))) for _ in range(1500)]
    fixed = ["", " ", "a  b ", "don't 're rex's !'s \n's", "<|endoftext|> a<|endoftext|>  b", "a" * 40_000, "word " * 20_000]
    return fixed + made


# exact duplicates


def test_exact_duplicates_match_string_comparison(spark):
    draw = random.Random(1)
    texts = [(i, "".join(draw.choice(["ab", " ", "\t", "  ", "c"]) for _ in range(draw.randint(0, 9)))) for i in range(300)]
    texts += [(400, None), (401, ""), (402, None)]
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    found = exact_dedup.exact_duplicates(documents(spark, texts), block_chars=3).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want
    assert len(found) == len(texts)


def test_blocks_that_share_a_digest_get_another_digest(spark):
    from pyspark.sql import functions as F

    weak = lambda block, seed: F.length(block).cast("long") if seed == 0 else F.xxhash64(F.lit(seed), block)
    texts = [(1, "aaabbb"), (2, "bbbaaa"), (3, "aaabbb"), (4, "aaabbbc")]
    names = exact_dedup.name_texts(documents(spark, texts), block_chars=3, digest=weak).collect()
    name = {r.doc_id: (r.level, r.name) for r in names}
    assert name[1] == name[3] and len(set(name.values())) == 3


def test_one_of_repeated_rows_is_kept_with_its_columns(spark):
    docs = documents(spark, [(5, "x y"), (5, "x y"), (None, "x  y"), (None, "alone"), (5, "other"), (6, "x y")])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("alone", None), ("other", 5), ("x y", 5)]


# near duplicates


def test_components_match_all_pairs(spark):
    draw = random.Random(2)
    base = [[draw.choice("abcdefghijklmnop") * 2 for _ in range(150)] for _ in range(6)]
    texts = []
    for i in range(240):
        words = list(base[i % 6])
        words[draw.randrange(150)] = draw.choice("qrst")
        texts.append((i, " ".join(words)))
    texts += [(900, None), (901, ""), (902, "Two words"), (903, "two WORDS")]
    prints = {i: simhash.fingerprint(t) & (2**64 - 1) for i, t in texts}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: root(i) for i in prints}
    assert sorted(r.doc_id for r in found if r.kept) == sorted({root(i) for i in prints})


def test_fingerprint_is_a_majority_over_shingle_hashes():
    import xxhash

    words = "One two THREE four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(2)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint("One two\tTHREE four") & (2**64 - 1) == want
    assert simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_stay_within_the_distance(spark, distance):
    prints = spark.createDataFrame([(0,), (1,), (3,), (-(2**63),), (255,)], "fingerprint long")
    links = simhash.fingerprint_links(prints, distance).collect()
    assert all(((r.src ^ r.dst) & (2**64 - 1)).bit_count() <= distance for r in links)
    assert bool(links) == (distance > 0)


# languages


def test_languages_of_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = language.is_held_out(docs.doc_id)
    model = language.fit_languages(docs.where(~held_out), train_per_language=60)
    found = language.identify_languages(docs.where(held_out), model).collect()
    assert len(found) > 200
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, [(i, t) for i, t in enumerate(["the cat and dog", "le chat et la", "12 !", "", None] * 2)], {0: "en", 1: "fr"})
    model = language.fit_languages(docs)
    assert [model.predict(t)[0] for t in ("the dog", "le chat", "...", None)] == ["en", "fr", "und", "und"]
    kept = language.drop_undetermined(docs, model)
    assert kept.columns == docs.columns and kept.count() == 4
    assert language.fit_languages(docs.limit(0)).predict("word") == ("und", 0.0)


def test_texts_in_unknown_languages_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null")
    foreign = ["кот сидит на окне и смотрит", "中文文本没有空格", "η γάτα κάθεται στο παράθυρο"]
    added = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(foreign)], "doc_id long, text string")
    kept = corpus_pipeline.recognised_language(spark, docs.unionByName(added, allowMissingColumns=True), "")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids == {r.doc_id for r in docs.where(docs.text.rlike(r"\p{L}")).select("doc_id").collect()}


def test_training_rows_are_shared_among_languages(spark, monkeypatch):
    docs = documents(spark, [(i, "the cat" if i % 2 else "le chat") for i in range(80)], {i: "en" if i % 2 else "fr" for i in range(80)})
    monkeypatch.setattr(language, "TRAIN_ROWS", 10)
    model = language.fit_languages(docs)
    assert [model.predict(t)[0] for t in ("the cat", "le chat")] == ["en", "fr"]


def test_unlabelled_texts_stay(spark):
    docs = documents(spark, enumerate(["the cat", "кот", "中", "12 !", "", None]))
    kept = corpus_pipeline.recognised_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


# mixing


def find_mix(tokens, **limits):
    """The mix of sources with so many tokens, their weights and passes."""
    shares = [t / sum(tokens) for t in tokens]
    sums = lambda exponents: [(sum(s**e for s in shares), sum(s**e * math.log(s) for s in shares)) for e in exponents]
    mix = mixing.find_mix(sums, sum(tokens), min(tokens), max(tokens), **limits)
    return [mix.weight(t) for t in tokens], [mix.passes(t) for t in tokens]


def test_weights_meet_the_repetition_limit_and_the_entropy():
    tokens = [8000.0, 1000.0, 500.0]
    weights, passes = find_mix(tokens, max_passes=2)
    assert max(passes) == pytest.approx(2) and min(passes) == pytest.approx(1)
    assert sum(weights) == pytest.approx(1)
    weights, _ = find_mix(tokens, entropy=0.9)
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9)
    assert find_mix(tokens, max_passes=1)[1] == pytest.approx([1, 1, 1])
    assert find_mix(tokens, max_passes=100)[0] == pytest.approx([1 / 3] * 3)
    assert find_mix(tokens, entropy=0.01)[0] == pytest.approx([t / 9500 for t in tokens])
    with pytest.raises(ValueError):
        find_mix(tokens)


def test_every_document_may_be_a_source(spark):
    texts = [(i, "word " * (1 + i % 3)) for i in range(3000)]
    docs = documents(spark, texts, sources={i: f"site {i}" for i, _ in texts})
    uses = Counter(r.row.doc_id for r in mixing.mix_sources(docs, max_passes=2).collect())
    assert {uses[i] for i in range(2, 3000, 3)} == {1} and {uses[i] for i in range(0, 3000, 3)} == {2}


def test_mix_measures_texts_without_spaces_in_tokens(spark, tokenizer_path):
    texts = [(i, "the quick brown fox" if i < 200 else "\u6587\u5b57\u5217" * 20) for i in range(400)]
    docs = documents(spark, texts, sources={i: "en" if i < 200 else "zh" for i, _ in texts})
    rows = mixing.mix_sources(docs, max_passes=1, tokens=token_counts.token_count(spark, tokenizer_path)).collect()
    assert len(rows) == 400 and {r.source_weight > 0.9 for r in rows if r.row.source == "zh"} == {True}


def test_mix_keeps_every_document_and_repeats_small_sources(spark):
    texts = [(i, "some words here") for i in range(600)] + [(600, None), (601, "")]
    sources = {i: "large" if i < 500 else "small" for i in range(600)} | {600: "small"}
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mix_sources(docs, max_passes=2).collect()
    uses = Counter(r.row.doc_id for r in rows)
    assert set(uses) == {i for i, _ in texts}
    assert all(uses[i] == 1 for i in range(500)) and sum(uses[i] for i in range(500, 600)) == pytest.approx(200, abs=4)
    first = [r.row.source for r in rows if r.position < 0.5]
    assert first.count("small") / len(first) == pytest.approx(2 / 7, abs=0.07)
    assert mixing.mixed_documents(docs, 1.0).columns == docs.columns


def test_mix_keeps_texts_without_words_in_the_largest_source(spark):
    texts = [(i, "some words here" if i < 4 else "") for i in range(60)]
    uses = Counter(r.row.doc_id for r in mixing.mix_sources(documents(spark, texts), max_passes=2).collect())
    assert uses == {i: 1 for i, _ in texts}


# packing


def test_first_fit_decreasing_matches_a_plain_search():
    draw = random.Random(3)
    sizes = [draw.randint(1, 100) for _ in range(500)]
    room, want = [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bin_ = next((b for b, r in enumerate(room) if r >= sizes[item]), len(room))
        room += [100] * (bin_ == len(room))
        room[bin_] -= sizes[item]
        want[item] = bin_
    assert packing.first_fit_decreasing(sizes, 100) == want
    assert packing.first_fit_decreasing([], 100) == [] and packing.first_fit_decreasing([7], 100) == [0]


def test_pieces_rebuild_every_document(spark, tokenizer_path, tokenizer, odd_texts):
    texts = [*enumerate(odd_texts[:400]), (9000, None), (9001, "twice"), (9001, "twice")]
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_path, sequence_tokens=64, group_documents=150).collect()
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 64
        found[p.doc_id] += ids
    for i, text in texts[:-2]:
        assert found[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.pack_documents(documents(spark, []), tokenizer_path).count() == 0


def test_copies_never_share_a_sequence(spark, tokenizer_path):
    draw = random.Random(6)
    texts = [(i, "some words " * draw.randint(1, 30)) for i in range(300)] * 3 + [(999, "always the same")] * 500
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_path, sequence_tokens=64, group_documents=250).collect()
    starts = Counter((p.sequence_id, p.doc_id, p.start) for p in pieces)
    assert max(starts.values()) == 1
    assert sum(p.start == 0 for p in pieces) == len(texts)
    assert len({p.sequence_id >> 32 for p in pieces if p.doc_id == 999}) > 1


def test_copies_take_the_first_bin_without_one():
    draw = random.Random(7)
    owners = [draw.randrange(40) for _ in range(300)]
    sizes = [1 + owner * 7 % 50 for owner in owners]
    room, held, want = [], [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = (b for b, r in enumerate(room) if r >= sizes[item] and owners[item] not in held[b])
        if (bin_ := next(fits, len(room))) == len(room):
            room.append(100)
            held.append(set())
        room[bin_] -= sizes[item]
        held[bin_].add(owners[item])
        want[item] = bin_
    assert packing.first_fit_decreasing(sizes, 100, owners) == want


# tokens


def test_token_counts_and_ids_match_the_library(spark, tokenizer_path, tokenizer, odd_texts):
    want = [e.ids for e in tokenizer.encode_batch(odd_texts, add_special_tokens=False)]
    with open(tokenizer_path, encoding="utf-8") as file:
        described = file.read()
    assert token_counts.TokenCounter(described).count(odd_texts).tolist() == [len(ids) for ids in want]
    encoder = TextEncoder(described)
    assert all(np.frombuffer(encoder.encode(text), "<u4").tolist() == ids for text, ids in zip(odd_texts, want))
    rows = token_counts.count_tokens(documents(spark, [(1, "é b"), (2, None), (None, "")]), tokenizer_path).collect()
    assert {(r.doc_id, r.n_bytes) for r in rows} == {(1, 4), (2, 0), (None, 0)}


def test_token_counts_survive_a_full_state_table(tokenizer_path, tokenizer, odd_texts, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_STATES", 200)
    monkeypatch.setattr(token_counts, "PART_CHARS", 500)
    with open(tokenizer_path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = odd_texts[:5] + odd_texts[6:300]
    assert counter.count(texts).tolist() == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_chunks_of_long_words_add_up(tokenizer_path, tokenizer):
    draw = random.Random(8)
    long = ["a" * 300_001, "ab" * 9000, "=" * 20_000, "".join(draw.choice("etaoinshr") for _ in range(60_000)), "\u6587\u5b57" * 9000]
    with open(tokenizer_path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = [f"some words {word} more" for word in long]
    assert counter.count(texts).tolist() == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_state_maps_compose_in_order():
    maps = np.random.default_rng(4).integers(0, 8, (37, 8)).astype(np.uint8)
    states, want = np.arange(8), []
    for row in maps:
        states = row[states]
        want.append(states)
    assert (token_counts.compose_maps(maps) == np.array(want)).all()


def test_states_that_read_one_byte_take_little_memory(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    words = [f"q{n * 7919:x}zz{n:o}" for n in range(5000)]
    counter.count(words)
    machine = counter._words
    assert machine._rows < len(machine._states) / 2


def test_many_equal_words_do_not_fill_the_state_table(tokenizer_path, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_STATES", 200)
    with open(tokenizer_path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    restarts = []
    restart = counter._words._restart
    monkeypatch.setattr(counter._words, "_restart", lambda kept: restarts.append(len(kept)) or restart(kept))
    counter.count(["word " * 1000])
    assert restarts == []
