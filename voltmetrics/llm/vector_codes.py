"""Vectors compressed to short codes, with the nearest codebook entries found through remembered grid cells.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  Parts that fall into the
same cell of a coarse grid share their candidates: an entry is left out of a
cell if some other entry is nearer from everywhere in it, that is, if the
entry's least distance to the cell's box exceeds the other's greatest.  The
candidates of a cell are worked out once and remembered; only they are compared
exactly, so the nearest entry is always found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltmetrics.llm.small_tables import if_small
from voltmetrics.llm.vectors import matrix, with_integers
from voltmetrics.session import shared_dir

# Edge of a grid cell, in integer steps of the components.
CELL = 32
# Cells that a task remembers; beyond that it starts afresh, which costs time but no accuracy.
CELLS_KEPT = 1 << 18
# Vectors assigned in one go, which bounds a task's memory.
BLOCK = 1024


class NearestEntries:
    """Finds the nearest entry of each part in ``books``, an array of positions x entries x part width."""

    def __init__(self, books: np.ndarray):
        self._books = books
        self._forget()

    def _forget(self) -> None:
        self._cells: dict[bytes, int] = {}
        self._counts = np.empty(0, np.int64)
        self._entries = np.empty(0, np.int64)

    def _remember(self, cells: np.ndarray) -> None:
        """Work out which entries can be nearest to a part in each of ``cells``: position, then grid coordinates."""
        books, low = self._books[cells[:, 0]], cells[:, None, 1:] * CELL
        below, above = low - books, books - (low + CELL - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        possible = least <= greatest.min(axis=1, keepdims=True)
        self._counts = np.concatenate([self._counts, possible.sum(axis=1)])
        self._entries = np.concatenate([self._entries, np.nonzero(possible)[1]])

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances of each vector's parts; of equally near entries, the first."""
        positions, entries, width = self._books.shape
        parts = vectors.reshape(-1, width)
        position = np.tile(np.arange(positions), len(vectors))
        cells = np.column_stack([position, parts // CELL])
        names, first, cell = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(),
                                       return_index=True, return_inverse=True)
        names = names.tolist()
        if len(self._cells) > CELLS_KEPT:
            self._forget()
        new = [at for at, name in enumerate(names) if name not in self._cells]
        if new:
            self._cells.update(zip((names[at] for at in new), range(len(self._cells), len(self._cells) + len(new))))
            self._remember(cells[first[new]])
        known = np.fromiter(map(self._cells.__getitem__, names), np.int64, len(names))[cell]
        # One row for each part and candidate; those of a part follow each other.
        counts, starts = self._counts[known], (np.cumsum(self._counts) - self._counts)[known]
        begins = np.cumsum(counts) - counts
        part = np.repeat(np.arange(len(parts)), counts)
        candidate = self._entries[np.arange(len(part)) + (starts - begins)[part]]
        apart = ((parts[part] - self._books[position[part], candidate]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(apart * entries + candidate, begins)
        return (best % entries).reshape(-1, positions), (best // entries).reshape(-1, positions)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield batch.slice(at, BLOCK)


def _part_sums(books: np.ndarray):
    """Each task's sums of the parts assigned to each entry, component by component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, entries, width = books.shape
        nearest, sums = NearestEntries(books), np.zeros((positions * entries, width), np.int64)
        counts = np.zeros(positions * entries, np.int64)
        for block in _blocks(batches):
            vectors = matrix(block.column(0))
            slot = (nearest.assign(vectors)[0] + np.arange(positions) * entries).ravel()
            np.add.at(sums, slot, vectors.reshape(-1, width))
            counts += np.bincount(slot, minlength=len(counts))
        slot, place = np.nonzero(np.repeat(counts[:, None] > 0, width, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(place), pa.array(sums[slot, place]),
                                          pa.array(counts[slot])], ["slot", "place", "total", "parts"])

    return run


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for ``vectors(vec_id, embedding)``: an array of positions x entries x part width.

    The entries start as the parts of the usable vectors with the smallest ids
    (ties: the smaller vector first) and are moved ``rounds`` times to the mean
    of all parts nearest to them, rounded down; unused entries stay.  The
    vectors' length must be a multiple of ``parts``.  Fewer vectors than
    ``entries`` give smaller codebooks, and none give empty ones.  Only sums
    for each entry reach the driver, whatever the number of vectors.
    """
    rows = with_integers(vectors)
    first = rows.orderBy("row.vec_id", "values").limit(entries).select("values").collect()
    books = np.array([r["values"] for r in first], np.int64).reshape(len(first), parts, -1 if first else 0) \
        .transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        sums = rows.select("values").mapInArrow(_part_sums(books), "slot long, place long, total long, parts long") \
            .groupBy("slot", "place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).collect()
        moved = books.reshape(-1, books.shape[2])
        for slot, place, total, count in sums:
            moved[slot, place] = total // count
        books = moved.reshape(books.shape)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``code`` (two hex digits a part) and ``error`` (the squared distance) of each usable vector; ``row`` holds its other columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestEntries(books)
        for block in _blocks(batches):
            codes, apart = nearest.assign(matrix(block.column(1)))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)]), pa.array(apart.sum(axis=1))],
                ["row", "code", "error"])

    rows = with_integers(vectors)
    return rows.mapInArrow(run, T.StructType([rows.schema["row"]]).add("code", "string").add("error", "long"))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by position, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    ``vectors(vec_id, embedding, label)`` may hold more columns; ``entries`` is
    at most 256.  ``label_error`` adds up the errors of equal labels, nulls
    together.  Vectors that are null or hold a null or non-finite component are
    left out, repeated rows stay repeated, and no rows give no rows.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors, parts, entries, rounds)
    shared_dir(vectors.sparkSession)
    coded = encode(vectors, books).select("row.vec_id", "row.label", "code", "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(if_small(totals), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
