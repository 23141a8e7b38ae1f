"""SimHash near-duplicates, found with vantage-point trees over Hamming distance.

A plain vantage-point tree prunes nothing here: almost all 64-bit fingerprints
lie 32 +- 4 bits from any vantage point, so a search radius of 4 bits crosses
every boundary.  Two steps make its triangle bounds sharp:

- The fingerprint is cut into ``max_distance // 2 + 1`` bands.  Prints within
  ``max_distance`` bits then differ by at most one bit in some band, so each
  band has a tree of its own that is searched with radius 1.
- Each level of a tree measures the distance to the vantage point on a bit of
  its own.  Distances over separate bits add up, so a search may leave its own
  branch at one level only.

The leaves are the shards.  Every print is stored in its home leaf of each band
and also sent to the leaves whose boundary it overlaps.  A leaf compares what it
holds on all 64 bits; if it holds many prints, it first sorts them in the same
way into trees over the bits that its own band leaves out, so that comparisons
grow far more slowly than the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.llm.components import connected_components
from voltmetrics.session import shared_dir

HASH_SEED = 42
# The trees' vantage point.  Any value does as well as any other for prints that are spread out.
VANTAGE_POINT = 0x5BD1E995A4093822
# Prints of a leaf that meet in one task; larger leaves are cut into blocks of this size.
BLOCK = 1 << 17
# Leaves with more prints are sorted into further trees before anything is compared.
COMPARED = 256
# Pairs of prints compared at once, which bounds memory.
_PAIRS = 1 << 21
# Hashes whose bits are counted at once, which bounds memory on very long texts.
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned 64-bit number.

    Words are separated by ASCII white space and compared in ASCII lower case.
    A text of fewer words is one shingle; one without words (or null) gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    first, last = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(first), _CHUNK):
        spans = zip(first[at:at + _CHUNK], last[at:at + _CHUNK])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, print)`` of every document; ``print`` holds the 64 bits as a long."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(prints, "doc_id long, text_hash long, print long")


def _cuts(width: int, max_distance: int) -> list[int]:
    """Where the bands of ``width`` bits begin and end: prints that are near differ by one bit at most in one of them."""
    # Two at least, so that a band's bits number its leaves.
    bands = max(2, max_distance // 2 + 1)
    return [width * i // bands for i in range(bands + 1)]


def _reached(prints: np.ndarray, cuts: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """The leaves that each print reaches: their numbers, and the places of the prints that visit (none: all, at home).

    A leaf's band is its number modulo the bands.  A print visits only the
    neighbouring leaves further from the vantage point: of two prints a bit
    apart, the nearer one visits the other's home.
    """
    apart, bands = prints ^ np.uint64(VANTAGE_POINT), len(cuts) - 1
    for band, (low, high) in enumerate(zip(cuts, cuts[1:])):
        path = (apart >> np.uint64(low) & np.uint64((1 << high - low) - 1)).astype(np.int64)
        home = band + bands * path
        yield home, None
        for level in range(high - low):
            near = np.flatnonzero(path >> level & 1 == 0)
            yield home[near] + (bands << level), near


def _leaves(max_distance: int):
    """The leaves that each print reaches in each band's tree; ``home`` is 1 for the leaf it belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for leaf, near in _reached(prints.view(np.uint64), _cuts(64, max_distance)):
                own = prints if near is None else prints[near]
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(own), pa.array(np.full(len(leaf), near is None, int))],
                                                 ["leaf", "print", "home"])

    return run


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every print of the links ``u``-``v`` but the smallest of each group, with that smallest one."""
    prints, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[:len(u)], ends[len(u):]
    label = np.arange(len(prints))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], least)
            np.minimum.at(label, end, least)
        label = label[label]
    moved = label != np.arange(len(prints))
    return prints[moved], prints[label[moved]]


def _links(leaf: np.ndarray, prints: np.ndarray, home: np.ndarray, max_distance: int,
           band: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among the prints of each leaf: those at home are compared with all.

    ``band`` says which bits the leaves come from; the prints of large leaves are
    sorted by the others into further trees.  Without it all are compared here.
    """
    order = np.lexsort((~home, leaf))
    leaf, prints, home = leaf[order], prints[order], home[order]
    starts = np.flatnonzero(np.concatenate(([True], leaf[1:] != leaf[:-1])))
    sizes = np.diff([*starts, len(leaf)])
    hosts = np.add.reduceat(home.astype(np.int64), starts)
    if band is not None and (sizes > COMPARED).any():
        band, number, cuts = band[order], np.repeat(np.arange(len(starts)), sizes), _cuts(64, max_distance)
        for one, (low, high) in enumerate(zip(cuts, cuts[1:])):
            own = np.flatnonzero(np.repeat(sizes > COMPARED, sizes) & (band == one))
            if not len(own):
                continue
            # Turned so that the band's own bits come last, where the further trees don't look.
            turned = prints[own] >> np.uint64(high % 64) | prints[own] << np.uint64(-high % 64) if high % 64 else prints[own]
            reached = [(number[own][slice(None) if near is None else near] << 32 | further,
                        prints[own][slice(None) if near is None else near], np.full(len(further), near is None))
                       for further, near in _reached(turned, _cuts(64 - high + low, max_distance))]
            yield from _links(*(np.concatenate([r[i] for r in reached]) for i in range(3)), max_distance, None)
        hosts = np.where(sizes > COMPARED, 0, hosts)
    # Each print meets those at home in its leaf, which come first there.
    partners, first = np.repeat(np.where(sizes > 1, hosts, 0), sizes), np.repeat(starts, sizes)
    ends = np.cumsum(partners)
    at = 0
    while at < len(prints):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PAIRS, side="right")))
        count = partners[at:to]
        one = np.repeat(np.arange(at, to), count)
        other = np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count) + first[one]
        a, b = prints[one], prints[other]
        near = (np.bitwise_count(a ^ b) <= max_distance) & (a != b)
        if near.any():
            yield _forest(a[near], b[near])
        at = to


def _search(max_distance: int):
    """Compare the prints of each leaf block; the rows of a block follow each other."""
    bands = len(_cuts(64, max_distance)) - 1

    def found(table: np.ndarray) -> pa.RecordBatch:
        changes = (table[1:, :2] != table[:-1, :2]).any(axis=1)
        block = np.concatenate(([0], np.cumsum(changes)))
        prints = np.ascontiguousarray(table[:, 2]).view(np.uint64)
        links = list(_links(block, prints, table[:, 3] == 1, max_distance, table[:, 0] % bands))
        u, v = (np.concatenate([np.empty(0, np.uint64), *[link[i] for link in links]]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            # The last block of a batch may go on in the next one.
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            if len(last):
                yield found(np.concatenate([*held, rows[:last[-1] + 1]]))
                held = [rows[last[-1] + 1:]]
            elif held and (held[0][0, :2] != rows[0, :2]).any():
                yield found(np.concatenate(held))
                held = [rows]
            else:
                held.append(rows)
        if held:
            yield found(np.concatenate(held))

    return run


def near_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(u, v)`` that join all prints within ``max_distance`` bits, directly or in steps.

    ``prints(print)`` holds distinct values.  A leaf gives at most one link per
    print it holds, however many pairs lie close together.
    """
    cells = prints.select("print").mapInArrow(_leaves(max_distance), "leaf long, print long, home long")
    large = cells.groupBy("leaf").count().where(F.col("count") > BLOCK) \
        .select("leaf", F.ceil(F.col("count") / BLOCK).alias("parts"))
    cells = cells.join(large, "leaf", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    # A large leaf is compared block against block: each block meets every other one once.
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    blocks = cells.select("leaf", F.explode(pairs).alias("pair"), "print", "home")
    return (blocks.repartition("leaf", "pair").sortWithinPartitions("leaf", "pair")
            .mapInArrow(_search(max_distance), "u long, v long").distinct())


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``(doc_id, text_hash, print, first)`` of every row; ``first`` is its group's smallest ``(doc_id, text_hash)``."""
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    distinct = prints.groupBy("print").agg(F.min(row).alias("first"))
    roots = connected_components(near_links(distinct.select("print"), max_distance))
    classes = distinct.join(roots, distinct["print"] == roots["node"], "left") \
        .select("print", "first", F.coalesce("root", "print").alias("root"))
    names = classes.groupBy("root").agg(F.min("first").alias("first"))
    named = classes.select("print", "root").join(names, "root").select("print", "first")
    return prints.join(named, "print").select("doc_id", "text_hash", "print", "first")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Every document with its SimHash and the group of near-duplicates it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` that can be reached over links of at most
    ``max_distance`` differing bits.  Null and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows stay repeated, rows
    without a ``doc_id`` keep their group but never name one, and columns
    other than ``doc_id`` and ``text`` are ignored.  No rows give no rows.
    """
    return _grouped(docs, shingle_words, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without all but the first (smallest ``doc_id``) of each group of near-duplicates.

    All columns are kept.  Rows that share a ``doc_id`` are told apart by their
    text; of those that repeat both, one stays.  Rows without a ``doc_id`` all stay.
    """
    found = _grouped(docs, shingle_words, max_distance)
    copies = found.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("text_hash") != F.col("first.text_hash"))) \
        .where("doc_id IS NOT NULL").select(F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    same = (F.col("doc_id") == F.col("copy_id")) & (F.col("text_hash") == F.col("copy_hash"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("doc_id"))
    kept = rows.join(copies, same, "left_anti").withColumn("nth", nth)
    return kept.where("nth = 1 OR doc_id IS NULL").select("row.*")
