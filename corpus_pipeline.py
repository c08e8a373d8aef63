"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns the rows for the
next one. Its result is written to the shared folder and read again, so a lost
executor never reaches back beyond the stage it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderly.llm.mixing import mix_documents
from orderly.llm.packing import pack_documents
from orderly.llm.pii import mask_documents
from orderly.llm.quality import good_documents
from orderly.llm.tables import read_table
from orderly.llm.text_dedup import without_near_duplicates
from orderly.sources.scratch import Scratch

NEAR_DUPLICATE_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return mask_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat documents until sources have their target shares."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, source_dir))
    return docs
