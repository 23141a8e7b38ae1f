"""From raw documents to token ids: identify, deduplicate, mask, mix, encode.

Each stage takes ``(spark, docs, source_dir)``.  Its result is written as
Parquet and read again as the ``docs`` of the next, so a stopped run loses one
stage at most and no plan spans two stages.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from voltmetrics.llm import byte_bpe, language, mixing, personal_data, simhash
from voltmetrics.session import shared_dir


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes lie within four bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document."""
    return byte_bpe.encode(docs, byte_bpe.vocabulary_path())


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_personal_data", mask_personal_data),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table stays in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4()}"
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
