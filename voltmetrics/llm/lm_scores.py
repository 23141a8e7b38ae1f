"""Cross-entropy difference: how much a document reads like a target text rather than like the corpus.

Two character trigram models are counted, one over target documents and one
over the whole corpus.  They are matched: same vocabulary, order and smoothing,
with the corpus counts scaled to the size of the target.  The score of a
document is the mean, over its characters, of the target model's loss less the
corpus model's loss; the lower it is, the closer the document is to the target.

Every character of the corpus has an entry of its own, and every trigram that
occurs is in the table, so the models grow with the corpus.  They are counted,
smoothed and kept as a table in Spark.  Trigrams of the most frequent
characters, and the most frequent ones of the rest, are sent to the executors;
the few others in a text are looked up by a join.  The texts are never shuffled
to be scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.llm.small_tables import if_small
from voltmetrics.session import shared_dir

# Entries, by frequency, whose trigrams are numbered densely.  This sets the speed only, not the scores.
COMMON = 128
# So many trigrams with a rarer character are sent to the executors, 12 MB at most; the others are joined.
SENT_TRIGRAMS = 1_000_000
# Weight of the shorter context in each estimate, in characters seen.
SMOOTHING = 20.0
# Up to this many target ids are sent to the executors, 16 MB at most; more are joined by shuffle.
BROADCAST_IDS = 1_000_000
# Characters of a text that are looked up at once, which bounds memory on very long texts.
_CHUNK = 1 << 20


def _pieces(text: str | None) -> Iterator[np.ndarray]:
    """The code points of a text; each piece after the first repeats the two before it."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    for at in range(0, len(points), _CHUNK):
        yield points[max(0, at - 2):at + _CHUNK]


def _trigrams(text: str | None, entry: np.ndarray, size: int = 0) -> Iterator[np.ndarray]:
    """The number of the trigram that ends at each character; entry 0 stands before the text.

    ``size`` is the number of entries, counted if not given.  Trigrams with an
    entry from ``COMMON`` on are numbered after all those without.
    """
    size = size or (int(entry.max()) + 1 if len(entry) else 1)
    base = min(size, COMMON)
    for nth, points in enumerate(_pieces(text)):
        codes = entry[points].astype(np.int64)
        if nth == 0:
            codes = np.concatenate(([0, 0], codes))
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        found = (a * base + b) * base + c
        if codes.max() >= base:
            rare = np.maximum(np.maximum(a, b), c) >= base
            found[rare] = base ** 3 + ((a * size + b) * size + c)[rare]
        yield found


def _count(docs: DataFrame, numbers, size: int) -> DataFrame:
    """``(number, n)``: how often each number occurs in the texts; ``numbers`` maps a text to arrays of them.

    Numbers below ``size`` are counted in a table, the others by sorting.
    """
    def rows(seen: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(n, pa.int64())], ["number", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, others, held = np.zeros(size, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                for found in numbers(text.as_py()):
                    if len(found) and found.max() >= size:
                        others.append(found[found >= size])
                        held += len(others[-1])
                        found = found[found < size]
                    if len(found) * 8 > size:
                        total += np.bincount(found, minlength=size)
                    else:
                        np.add.at(total, found, 1)
                    if held > 4 * _CHUNK:
                        yield rows(*np.unique(np.concatenate(others), return_counts=True))
                        others, held = [], 0
        if others:
            yield rows(*np.unique(np.concatenate(others), return_counts=True))
        seen = np.flatnonzero(total)
        yield rows(seen, total[seen])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "number long, n long") \
        .groupBy("number").agg(F.sum("n").alias("n"))


def _differences(counts: DataFrame, size: int) -> DataFrame:
    """``(number, corpus, difference)`` of each trigram in ``counts(number, corpus, target)``.

    The difference is that of natural-log losses, each order smoothed by the
    next shorter one.  A window holds at most one row per character.
    """
    base = min(size, COMMON)
    rare = F.col("number") >= base ** 3
    split = counts.withColumn("step", F.when(rare, size).otherwise(base)) \
        .withColumn("left", F.col("number") - F.when(rare, base ** 3).otherwise(0)) \
        .selectExpr("number", "corpus", "target", "left div step div step AS a", "left div step % step AS b",
                    "left % step AS c")

    def sums(suffix: str) -> list[Column]:
        return [F.sum(x).alias(x + suffix) for x in ("corpus", "target")]

    everything = {name: n or 0 for name, n in split.agg(*sums("_all")).first().asDict().items()}
    pairs = split.groupBy("b", "c").agg(*sums("_bc"))
    found = pairs.join(if_small(split.groupBy("c").agg(*sums("_c"))), "c") \
        .join(if_small(split.groupBy("b").agg(*sums("_b"))), "b").join(split, ["b", "c"])
    start = Window.partitionBy("a", "b")
    found = found.select("*", *(F.sum(x).over(start).alias(x + "_ab") for x in ("corpus", "target")))
    # Both models end up with as many characters as the target.
    length = everything["target_all"]

    def loss(x: str, scale: float) -> Column:
        def n(suffix: str) -> Column:
            return F.col(x + suffix) * scale

        chance = (n("_c") + SMOOTHING / size) / (length + SMOOTHING)
        chance = (n("_bc") + SMOOTHING * chance) / (n("_b") + SMOOTHING)
        return -F.log((n("") + SMOOTHING * chance) / (n("_ab") + SMOOTHING))

    difference = loss("target", 1.0) - loss("corpus", length / max(everything["corpus_all"], 1))
    return found.select("number", "corpus", difference.alias("difference"))


class Model(NamedTuple):
    """The entry of every code point, their number, and ``(number, corpus, difference)`` of each trigram."""

    entry: np.ndarray
    size: int
    differences: DataFrame


def fit(docs: DataFrame, target: DataFrame) -> Model:
    """Count both models.

    ``docs`` is the corpus and ``target`` holds the documents of it to resemble;
    both need a ``text``.  With no target text every difference follows from
    smoothing alone.
    """
    shared_dir(docs.sparkSession)
    # At most one row per character there is.
    points = _count(docs, _pieces, 0x110000).sort(F.desc("n"), "number").toArrow()["number"].to_numpy()
    # The two code points that a later piece repeats count twice, which only matters to the order of rare ones.
    size = len(points) + 1
    entry = np.zeros(0x110000, np.uint32)
    entry[points] = np.arange(1, size)

    def trigrams(text: str | None) -> Iterator[np.ndarray]:
        return _trigrams(text, entry, size)

    dense = min(size, COMMON) ** 3
    none = F.lit(0).cast("long")
    counts = _count(docs, trigrams, dense).select("number", F.col("n").alias("corpus"), none.alias("target")) \
        .unionByName(_count(target, trigrams, dense).select("number", none.alias("corpus"), F.col("n").alias("target"))) \
        .groupBy("number").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
    return Model(entry, size, _differences(counts.checkpoint(), size).checkpoint())


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, score)`` of every whole text; the score of a null or empty text is null.

    ``docs`` are documents of the corpus that the model was fitted on.
    """
    entry, size, differences = model
    dense = min(size, COMMON) ** 3
    near = differences.where(F.col("number") < dense).select("number", "difference").toArrow()
    common = np.zeros(dense, np.float32)
    common[near["number"].to_numpy()] = near["difference"].to_numpy()
    far = differences.where(F.col("number") >= dense).sort(F.desc("corpus"), "number").limit(SENT_TRIGRAMS) \
        .select("number", "difference").toArrow().sort_by("number")
    shared = docs.sparkSession.sparkContext.broadcast(
        (entry, common, far["number"].to_numpy(), far["difference"].to_numpy().astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, common, sent, sent_difference = shared.value
        for batch in batches:
            sizes, sums, others = [], [], []
            for text in batch.column(1):
                n, total, unknown = 0, 0.0, []
                for found in _trigrams(text.as_py(), entry, size):
                    n += len(found)
                    rare = found[found >= dense]
                    total += common[found[found < dense] if len(rare) else found].sum(dtype=np.float64)
                    if len(rare):
                        known = np.isin(rare, sent)
                        total += sent_difference[np.searchsorted(sent, rare[known])].sum(dtype=np.float64)
                        unknown.extend(rare[~known].tolist())
                sizes.append(n)
                sums.append(float(total))
                others.append(unknown)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()),
                 pa.array(others, pa.list_(pa.int64()))], ["doc_id", "n_tokens", "total", "others"])

    # Written once, so that a row keeps its number when a task is run again.
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_tokens long, total double, others array<long>").checkpoint() \
        .withColumn("row", F.monotonically_increasing_id())
    others = rows.select("row", F.explode("others").alias("number")).join(differences, "number") \
        .groupBy("row").agg(F.sum("difference").alias("more"))
    total = F.col("total") + F.coalesce("more", F.lit(0.0))
    return rows.join(others, "row", "left").select("doc_id", "n_tokens", F.try_divide(total, "n_tokens").alias("score"))


def quality_likeness(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document scored for likeness to those that ``labels(doc_id, quality)`` calls good (1).

    The target model takes all good documents, the corpus model all documents.
    The texts are read four times, however many labels there are.
    Repeated rows stay repeated; columns besides ``doc_id`` and ``text`` are ignored.
    """
    shared_dir(docs.sparkSession)
    good = labels.where("quality = 1").select("doc_id").distinct().checkpoint()
    target = docs.join(F.broadcast(good) if good.count() <= BROADCAST_IDS else good, "doc_id", "left_semi")
    return score(docs, fit(docs, target))
