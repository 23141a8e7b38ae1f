"""Language identification by compression.

A text compresses best after other text of its own language.  Each language has
a zstandard raw-content dictionary of passages from labelled documents; a text is
compressed with every dictionary and belongs to the one that leaves the fewest
bytes.  Where the two best are nearly even, the document is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.llm.small_tables import if_small

# About this many labelled documents of each language are looked at, whole, and this many of their
# passages make up its dictionary: these bound what is fitted, and so what is broadcast.
SAMPLE_DOCS = 1600
PASSAGES, PASSAGE_CHARS = 400, 500
# A text is compressed in pieces of this size, so that the dictionary counts to its end.
PIECE_BYTES = 4096
LEVEL = 6
# The least saving against the second-best language, as a share of its size.
MIN_MARGIN = 0.002
UNKNOWN = "und"


def fit_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from ``labelled(doc_id, text, lang)``.

    Rows without text or language are left out.  The sample of a language are
    the documents whose hashed ``doc_id`` falls into a share that leaves about
    ``SAMPLE_DOCS`` of them.  Their whole texts are cut into passages; the
    dictionary joins the ``PASSAGES`` different ones with the smallest hashes, so
    every part of every sampled text has the same chance, and repeated headers
    or copies count once.  Every run gives the same.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)
    share = known.groupBy("lang").agg((float(SAMPLE_DOCS) / F.count(F.lit(1))).alias("share"))
    sample = known.join(if_small(share), "lang").where(place < F.col("share"))
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), F.lit(0))
    passages = sample.select("lang", F.explode(cut).alias("passage")).distinct()
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage"))
    chosen = passages.withColumn("nth", nth).where(F.col("nth") <= PASSAGES).collect()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(chosen, key=lambda row: row["nth"]):
        texts.setdefault(row["lang"], []).append(row["passage"].lower().encode())
    return {lang: b"\n".join(parts) for lang, parts in texts.items()}


class Classifier:
    """Compressors of all languages; ``classify`` gives the language and the margin of a text."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._compress = []
        for lang, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Matches from three bytes on, since short texts share few longer ones.
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, dict_size=len(content), min_match=3, write_content_size=0, write_checksum=0, write_dict_id=0)
            data.precompute_compress(compression_params=settings)
            self._compress.append((lang, zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language that leaves the fewest bytes (ties: the first by name) and its relative saving."""
        if not self._compress or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(compress(p)) for p in pieces), lang) for lang, compress in self._compress)
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """All columns of ``docs`` as ``row``, with ``lang_pred``, ``score`` (the margin, 0 to 1) and ``rejected``.

    Every whole text is read.  A text that is null or has no letter is ``und``
    and rejected; so is every text if no language was learnt.  A text whose
    margin is under ``min_margin`` keeps its best guess but is rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(shared.value)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), guess(F.col("text").cast("string")).alias("guess")).select(
        "row", "guess.*", ((F.col("guess.lang_pred") == UNKNOWN) | (F.col("guess.score") < min_margin)).alias("rejected"))


def held_out(docs: DataFrame, folds: int = 5):
    """Whether a row is kept from learning: one of ``folds`` parts by the CRC-32 of its ``doc_id``."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % folds == 0, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, rejected)`` of every document, learnt from those not held out."""
    learnt = fit_dictionaries(docs.where(~held_out(docs)))
    found = identify(docs.select("doc_id", "text", held_out(docs).alias("held_out")), learnt)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "rejected")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is told with a clear margin, with all their columns."""
    return identify(docs, fit_dictionaries(docs)).where("NOT rejected").select("row.*")
