"""Hard negatives for contrastive training: near vectors of another label, found with coordinate pruning.

A search asks for the highest inner products of an anchor that lie between two
scores.  The vectors are kept in buckets of similar length.  A score then
becomes a least cosine for the whole bucket, and with it each coordinate of a
matching vector's direction must lie in a range around the anchor's own: the
directions within that angle of the anchor's.  The ranges of the anchor's
largest coordinates (its focus) are cut from sorted coordinate lists and
intersected; what is left is scored exactly.  The least score rises as better
vectors are found.

Anchors are searched in blocks of bounded size.  A block is sent to all tasks,
and each task searches the rows it has, so that no row is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.llm.vectors import matrix, with_integers
from voltmetrics.session import shared_dir

# Anchors searched in one pass over the rows: with 768 components, 25 MB in each executor.
ANCHORS_A_PASS = 4096
# Vectors of a bucket, and of the block a task cuts into buckets.
BUCKET, BLOCK = 8192, 32768
# Coordinates of an anchor whose ranges are intersected.
FOCUS = 3
# Room for rounding in the bounds, which only choose candidates.
ROUNDING = 1e-9

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


@dataclass
class Searches:
    """What to look for: for search ``i``, scores from ``low[i]`` to ``high[i]`` with the anchor of number ``anchor[i]``."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool


class Bucket:
    """Vectors of similar length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self._directions = vectors / np.maximum(lengths, 1)[:, None]

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self._directions, axis=0)
        return order, np.take_along_axis(self._directions, order, axis=0)

    def candidates(self, direction: np.ndarray, cosine: float) -> np.ndarray | None:
        """Places of the vectors that may reach ``cosine`` with ``direction``; none stands for all."""
        order, coordinates = self._sorted
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        angle, reach = np.arccos(np.clip(direction[focus], -1, 1)), np.arccos(np.clip(cosine, -1, 1))
        least = np.cos(np.minimum(angle + reach, np.pi)) - ROUNDING
        most = np.cos(np.maximum(angle - reach, 0)) + ROUNDING
        cuts = [np.searchsorted(coordinates[:, f], [a, b + ROUNDING]) for f, a, b in zip(focus, least, most)]
        found = None
        for at in np.argsort([end - start for start, end in cuts]):
            start, end = cuts[at]
            if end - start == len(order):
                break
            if found is None:
                found = order[start:end, focus[at]]
            else:
                own = self._directions[found, focus[at]]
                found = found[(own >= least[at]) & (own <= most[at])]
        return found


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by the smaller id."""
    if len(scores) > k:
        kept = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[kept], ids[kept]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class Best:
    """The first ``k`` vectors of every search among those seen so far."""

    def __init__(self, searches: Searches, k: int):
        self._wanted, self._k = searches, k
        none = np.empty(0, np.int64)
        self.found = [(none, none)] * len(searches.anchor)
        self._least = searches.low.copy()
        self._lengths = np.sqrt((searches.vectors.astype(np.float64) ** 2).sum(axis=1))
        self._of = [np.empty(0, np.int64)] * len(searches.vectors)
        for anchor, own in zip(*_groups(searches.anchor)):
            self._of[anchor] = own

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), BUCKET):
            own = order[at:at + BUCKET]
            self._see_bucket(Bucket(ids[own], labels[own], vectors[own], lengths[own]))

    def _see_bucket(self, bucket: Bucket) -> None:
        wanted, whole = self._wanted, []
        # Products are exact in floating point up to 2 ** 53, which lets the fast matrix product do them.
        kind = np.float64 if bucket.longest * self._lengths.max() < 2 ** 53 else np.int64
        vectors = bucket.vectors.astype(kind)
        for anchor, own in enumerate(self._of):
            if not len(own):
                continue
            least, reach = self._least[own].min(), self._lengths[anchor] * bucket.longest
            if least > reach * (1 + ROUNDING):
                continue
            places = bucket.candidates(wanted.vectors[anchor] / self._lengths[anchor], least / reach) if least > 0 else None
            if places is None:
                whole.append(anchor)
            elif len(places):
                self._take(anchor, bucket, places, vectors[places] @ wanted.vectors[anchor].astype(kind))
        for at in range(0, len(whole), 64):
            group = whole[at:at + 64]
            for anchor, scores in zip(group, wanted.vectors[group].astype(kind) @ vectors.T):
                self._take(anchor, bucket, slice(None), scores)

    def _take(self, anchor: int, bucket: Bucket, places: np.ndarray | slice, scores: np.ndarray) -> None:
        wanted, own = self._wanted, self._of[anchor]
        ids, labels = bucket.ids[places], bucket.labels[places]
        fits = (labels == wanted.labels[anchor]) & (ids != wanted.ids[anchor]) if wanted.same_label \
            else labels != wanted.labels[anchor]
        fits &= scores >= self._least[own].min()
        scores, ids = scores[fits].astype(np.int64), ids[fits]
        for search in own:
            near = (scores >= self._least[search]) & (scores <= wanted.high[search])
            if near.any():
                before = self.found[search]
                found = _first(np.concatenate([before[0], scores[near]]), np.concatenate([before[1], ids[near]]), self._k)
                self.found[search] = found
                if len(found[0]) == self._k:
                    self._least[search] = found[0][-1]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The different keys and the places of each."""
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    return found, np.split(order, starts[1:]) if len(found) else []


def _search(rows: DataFrame, searches: Searches, k: int) -> DataFrame:
    """``(search, score, id)`` of the first ``k`` rows of every search, with their ``rank`` from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(searches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held = Best(shared.value, k), []

        def see() -> None:
            if held:
                table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                best.see(table.column(0).to_numpy(), table.column(1).to_numpy(), matrix(table.column(2)))
                held.clear()

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                see()
        see()
        numbers = np.repeat(np.arange(len(best.found)), [len(scores) for scores, _ in best.found])
        scores, ids = (np.concatenate([np.empty(0, np.int64), *[f[i] for f in best.found]]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(scores), pa.array(ids)], ["search", "score", "id"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return rows.select("row.vec_id", F.col("row.label").cast("long").alias("label"), "values") \
        .mapInArrow(run, "search long, score long, id long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mine_block(rows: DataFrame, anchors: list, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    """The hard negatives of at most about ``ANCHORS_A_PASS`` anchors."""
    vectors = np.array([a["values"] for a in anchors], np.int64)
    ids, labels = (np.array([a["row"][name] for a in anchors], np.int64) for name in ("vec_id", "label"))
    most = np.iinfo(np.int64).max
    each = np.full(len(anchors), most)
    near = _search(rows, Searches(vectors, ids, labels, np.arange(len(anchors)), -each, each, True), positives).collect()
    # Only a positive score leaves room between the two shares of it; zero leaves zero itself.
    pairs = sorted((r["search"], r["rank"], r["id"], r["score"]) for r in near if r["score"] >= 0)
    spark = rows.sparkSession
    if not pairs:
        return spark.createDataFrame([], RESULT)
    anchor, _, positive, score = np.array(pairs, np.int64).T
    low, high = -(-band[0] * score // 100), band[1] * score // 100
    found = _search(rows, Searches(vectors, ids, labels, anchor, low, high, False), negatives)
    about = spark.createDataFrame(list(zip(range(len(pairs)), ids[anchor].tolist(), positive.tolist(), score.tolist())),
                                  "search long, anchor_id long, positive_id long, positive_score long")
    return found.join(F.broadcast(about), "search").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that aren't too near.

    ``vectors(vec_id, embedding, label)`` may hold more columns; ``is_anchor``
    is a condition on them.  Scores are inner products of the integer vectors
    (see :mod:`voltmetrics.llm.vectors`) and must fit a long; higher ones come
    first, ties by the smaller ``vec_id``.  An anchor's positives are its first
    rows of the same label with another ``vec_id``.  A negative's score lies
    between ``band`` percent of the positive's; ``rank`` counts from 1.

    Rows without a label or a usable vector take no part.  Repeated rows count
    as often as they appear, but a repeated anchor is searched once.  Without
    anchors, positives or negatives there are no rows.
    """
    spark = vectors.sparkSession
    folder = f"{shared_dir(spark)}/hard_negatives/{uuid.uuid4()}"
    rows = with_integers(vectors.where("label IS NOT NULL").select("vec_id", "embedding", "label", is_anchor.alias("anchor")))
    anchors = rows.where("row.anchor").distinct().checkpoint()
    passes = -(-anchors.count() // ANCHORS_A_PASS)
    part = F.pmod(F.xxhash64("row.vec_id", "values"), F.lit(passes))
    for number in range(passes):
        block = anchors.where(part == number).collect()
        if block:
            _mine_block(rows, block, positives, negatives, band).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder) if passes else spark.createDataFrame([], RESULT)
