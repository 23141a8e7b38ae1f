"""One function per corpus job, ``(spark, source_dir) -> DataFrame``, over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from voltmetrics.llm import byte_bpe, language, licenses, lm_scores, mixing, multiset_prints, personal_data, quality, \
    simhash
from voltmetrics.llm.vector_codes import compress


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def likeness_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each document reads like those labelled good."""
    return lm_scores.quality_likeness(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash over four-word shingles and its group within four bits."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=4, max_distance=4)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice and whole licence text in the documents, with coverage and place.

    Whole texts are compared with the files in the folder that ``LICENSE_TEXTS_DIR`` names.
    """
    texts = licenses.license_texts(os.environ.get("LICENSE_TEXTS_DIR", "/usr/share/common-licenses"))
    return licenses.find_licenses(_table(spark, source_dir, "documents"), [*licenses.default_templates(), *texts])


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data.personal_data_report(_table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents to keep, by rules that are safe for good documents."""
    found = quality.quality_verdicts(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    return mixing.mix(_table(spark, source_dir, "documents")).select(
        "row.doc_id", "size", "source_size", "target", "taken")


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled ones that are not held out."""
    return language.predict_languages(_table(spark, source_dir, "documents"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, source_dir, "documents"), byte_bpe.vocabulary_path())


def multiset_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's additive fingerprint, beside that of an edited copy."""
    return multiset_prints.edit_likeness(_table(spark, source_dir, "documents"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding as sixteen codebook numbers, with what the codes lose."""
    return compress(_table(spark, source_dir, "embeddings"), parts=16, entries=64, rounds=2)
