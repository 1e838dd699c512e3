"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm import (
    collocations,
    decontamination,
    exact_dedup,
    language,
    licenses,
    mixing,
    packing,
    periodic_runs,
    personal_data,
    quality,
    secrets,
    simhash,
    token_counts,
)
from hostlens.llm.spans import listed, merged
from hostlens.workspace import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the training mix with its place, small sources read up to four times."""
    tokens = token_counts.token_count(spark, tokenizer_file())
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), max_passes=4.0, tokens=tokens)
    return mixed.select("row.doc_id", "row.source", "source_weight", "pass", "position")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, chosen by the smallest doc_id."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind the verdict."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"]
    return quality.score_quality(read_table(spark, tables_dir, "documents")).select(columns)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def _span_report(found: DataFrame, checked: list[str]) -> DataFrame:
    """Counts and places of spans; ``checked`` kinds come first and have a digest of their own."""
    kinds = [*checked, *(c for c in found.columns if c != "doc_id" and c not in checked)]
    base = listed(merged({kind: F.col(kind) for kind in checked}))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in checked],
        F.sha2(base, 256).alias("base_sha256"),
        listed(merged({kind: F.col(kind) for kind in kinds})).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    judge = personal_data.fit_judge(spark)
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"), judge)
    return _span_report(found, [*personal_data.FORMATS])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    return _span_report(found, [rule.kind for rule in secrets.BASE_RULES])


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    docs = read_table(spark, tables_dir, "documents")
    return licenses.find_licenses(docs, licenses.fit_licenses(docs))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the text without repetitions."""
    order = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter")))
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    found = periodic_runs.periodic_runs(docs).withColumn("longest", F.array_max(order))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat ten words in a row of a benchmark item, with a digest of the items' ids."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.contaminated_documents(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
