"""Vector codes and hard negatives against plain versions that compare everything with everything."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltmetrics.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, note string, embedding array<float>, label int"
ODD = [(1, "x", None, 1), (2, "x", [], 1), (3, "x", [None] * 8, 1), (4, "x", [math.nan] * 8, 1), (5, "x", [math.inf] * 8, 1)]


def _vectors(count: int, spread: float = 0.2, seed: int = 1) -> list[tuple]:
    """Rows around three centres, with repeated vectors, a repeated row and some without a label."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (3, 8))
    rows = [(i, "x", (centres[i % 3] + rng.normal(0, spread, 8)).tolist(), i % 3 if i % 11 else None) for i in range(count)]
    return [*rows, *[(count + i, "x", rows[2][2], i % 3) for i in range(count // 4)], rows[3]]


def _integers(rows: list[tuple]) -> np.ndarray:
    return np.array([[math.floor(256 * float(np.float32(x))) for x in row[2]] for row in rows], np.int64)


def _plain_codes(rows, parts, entries, rounds):
    cut = _integers(rows).reshape(len(rows), parts, -1)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], cut[i].ravel().tolist()))[:entries]
    books = cut[first].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                own = cut[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    codes, errors = nearest()
    labels = {row[3]: 0 for row in rows}
    for row, error in zip(rows, errors.tolist()):
        labels[row[3]] += error
    return sorted((row[0], "".join(f"{c:02x}" for c in code), error, labels[row[3]], vector_codes.codebooks_digest(books))
                  for row, code, error in zip(rows, codes.tolist(), errors.tolist()))


@pytest.mark.parametrize("count,parts", [(400, 4), (400, 2), (5, 8)])
def test_codes_equal_a_plain_search(spark, count, parts):
    rows = _vectors(count)
    table = spark.createDataFrame([*rows, *ODD], SCHEMA).repartition(3)
    found = vector_codes.compress(table, parts=parts, entries=16, rounds=2).collect()
    assert sorted(map(tuple, found)) == _plain_codes(rows, parts, 16, 2)


def test_no_usable_vector_gives_no_codes(spark):
    assert vector_codes.compress(spark.createDataFrame(ODD, SCHEMA)).collect() == []


def test_cells_leave_out_entries_and_may_be_forgotten(monkeypatch):
    rng = np.random.default_rng(2)
    books, vectors = rng.integers(-200, 200, (4, 64, 2)), rng.integers(-250, 250, (3000, 8))
    nearest = vector_codes.NearestEntries(books)
    codes, apart = nearest.assign(vectors)
    assert nearest._counts.mean() < 16
    monkeypatch.setattr(vector_codes, "CELLS_KEPT", 0)
    again = nearest.assign(vectors)
    every = ((vectors.reshape(-1, 4, 1, 2) - books[None]) ** 2).sum(axis=3)
    assert (codes == every.argmin(axis=2)).all() and (apart == every.min(axis=2)).all() and (again[0] == codes).all()


def test_vectors_of_different_lengths_are_an_error(spark):
    table = spark.createDataFrame([(1, "x", [1.0] * 8, 1), (2, "x", [1.0] * 16, 1)], SCHEMA).coalesce(1)
    with pytest.raises(Exception, match="inhomogeneous|same number of components"):
        vector_codes.compress(table, parts=2).collect()


def _plain_negatives(rows, every, positives, negatives, band):
    rows = [row for row in rows if row[3] is not None]
    vectors, out = _integers(rows), []
    for anchor in {(row[0], row[3], tuple(v)) for row, v in zip(rows, vectors.tolist()) if row[0] % every == 0}:
        scored = sorted((-int(s), row[0], row[3]) for s, row in zip(vectors @ np.array(anchor[2]), rows))
        for high, positive, _ in [s for s in scored if s[2] == anchor[1] and s[1] != anchor[0]][:positives]:
            near = [s for s in scored if s[2] != anchor[1] and band[0] * -high <= 100 * -s[0] <= band[1] * -high]
            out += [(anchor[0], positive, rank, s[1], -high, -s[0]) for rank, s in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 0.2])
def test_negatives_equal_a_plain_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_PASS", 20)
    rows = _vectors(600, spread)
    table = spark.createDataFrame([*rows, *ODD], SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 13 == 0, 4, 6, (20, 95))
    assert sorted(map(tuple, found.collect())) == _plain_negatives(rows, 13, 4, 6, (20, 95)) != []


def test_no_anchor_gives_no_negatives(spark):
    table = spark.createDataFrame([*_vectors(20), *ODD], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 0).collect() == []
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_coordinate_ranges_keep_every_match_and_leave_rows_out():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-50, 50, (2000, 6))
    vectors[:, 0] += 80
    lengths = np.sqrt((vectors ** 2.0).sum(axis=1))
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000, int), vectors, lengths)
    pruned = 0
    for anchor in vectors[:200]:
        direction = anchor / np.sqrt((anchor ** 2).sum())
        places = bucket.candidates(direction, 0.95)
        matches = np.flatnonzero(vectors @ direction >= 0.95 * lengths)
        assert places is None or set(matches) <= set(places.tolist())
        pruned += places is not None and len(places) < 1000
    assert pruned > 100
