"""Helpers shared by the document operators."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

T = TypeVar("T")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: the point from which lost work is redone."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Tells rows apart that share a doc_id."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept (doc_id, text_key)`` names, with the columns of ``docs``.

    A row delivered several times (same doc_id, same text) is returned once.
    Null ids match null ids.
    """
    # The row travels in one struct, so its column names can't clash with the keys.
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    named = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    found = keyed.join(named, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi")
    copy = F.row_number().over(Window.partitionBy("id", "key").orderBy("key"))
    return found.withColumn("copy", copy).where("copy = 1").select("row.*")


def once_per_worker(key: object, build: Callable[[], T]) -> T:
    """``build()``, kept for later tasks of the same Python worker process, until another key is asked for.

    Workers outlive a job, so what they keep for one stage must not add to the memory of the next.
    Task functions are shipped by value, so a module global would start empty in every task.
    """
    store = sys.__dict__.setdefault("_hostlens_worker_store", {})
    if key not in store:
        store.clear()
        pa.default_memory_pool().release_unused()
        store[key] = build()
    return store[key]
