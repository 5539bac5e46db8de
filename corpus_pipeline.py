"""Preparing a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, documents, tables_dir)`` and returns a table that is
written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import language
from furrow.llm.decontaminate import without_leaks
from furrow.llm.packing import pack_documents
from furrow.llm.samples import free_name
from furrow.llm.secret_scan import mask_secrets
from furrow.llm.similar_documents import without_near_copies
from furrow.llm.storage import read_table, written


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and label with it those that have no label yet.

    If no document has a label to learn from, all that hold a letter stay as they are.
    """
    model = language.fit_languages(documents)
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    name, score = free_name(documents, "lang_pred"), free_name(documents, "lang_score")
    named = language.identify_languages(documents, model, name=name, score=score).where(F.col(name) != language.UNDETERMINED)
    return named.withColumn("lang", F.coalesce("lang", name)).select(documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return without_near_copies(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(documents, read_table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(documents).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; every result but the last is written to the shared folder."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = written(stage(spark, documents, tables_dir), name)
    return STAGES[-1][1](spark, documents, tables_dir)
