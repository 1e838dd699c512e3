"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept. Stages are stored as Parquet,
so a stage that fails is run again from the last stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm import exact_dedup, jobs, language, mixing, packing, simhash, token_counts
from hostlens.llm.rows import stored
from hostlens.workspace import new_run, read_table

#: Small sources are read at most this often.
MAX_PASSES = 1.5


def recognised_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages of the labelled ones."""
    model = language.fit_languages(docs.where(~language.is_held_out(F.col("doc_id"))))
    return language.drop_undetermined(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal text."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones weigh less."""
    return mixing.mixed_documents(docs, MAX_PASSES, token_counts.token_count(spark, jobs.tokenizer_file()))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mix into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("language", recognised_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), folder.path(f"{number}-{name.replace(' ', '-')}"))
    return docs
