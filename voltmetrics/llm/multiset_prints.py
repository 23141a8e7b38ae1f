"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph hashes to a wide vector of numbers, and a document's fingerprint
is their sum, lane by lane, modulo a power of two.  It does not depend on the
order of paragraphs, and one is inserted or deleted by adding or subtracting
its vector.  Since the numbers are spread evenly around zero, the angle between
two fingerprints also tells how much text the documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64
# Lanes are kept modulo 2 ** LANE_BITS, as signed numbers.
LANE_BITS = 40
# Texts often come without line breaks, so that a sentence end also closes a paragraph.
PARAGRAPH_END = r"\n|(?<=[.!?])\s"


def _wrap(lane: Column) -> Column:
    return F.shiftright(F.shiftleft(lane, 64 - LANE_BITS), 64 - LANE_BITS)


def text_print(text: Column) -> Column:
    """The fingerprint of a text, as an array of ``LANES`` longs; null and empty texts have all zeros."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    # Two hashes of different kinds, so that no two paragraphs are taken for each other.
    hashes = F.transform(paragraphs, lambda p: F.struct(F.xxhash64(p).alias("a"), F.hash(p).alias("b")))
    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(hashes, zeros, lambda lanes, h: F.transform(
        lanes, lambda x, lane: x + F.shiftright(F.xxhash64(h["a"], h["b"], lane), 32)), lambda x: F.transform(x, _wrap))


def add(one: Column, other: Column) -> Column:
    """The fingerprint of both paragraph sets together."""
    return F.zip_with(one, other, lambda x, y: _wrap(x + y))


def subtract(one: Column, other: Column) -> Column:
    """The fingerprint of ``one`` without the paragraphs of ``other``."""
    return F.zip_with(one, other, lambda x, y: _wrap(x - y))


def likeness(one: Column, other: Column) -> Column:
    """From 0 (nothing in common) to 1 (equal): the cosine of the angle, where it is positive.

    Chance makes unrelated texts differ from 0 by about ``1 / sqrt(LANES)``.
    """
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, p: s + p)

    return F.when(one == other, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(
        F.try_divide(dot(one, other), F.sqrt(dot(one, one)) * F.sqrt(dot(other, other))), F.lit(0.0)))))


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    digits = LANE_BITS // 4
    return F.lower(F.concat_ws("", F.transform(lanes, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(digits)))))


def _range_of(value: Column, bounds: list[int], first: int = 0) -> Column:
    """The number of bounds up to ``value``, plus ``first``, found by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(value < bounds[middle], _range_of(value, bounds[:middle], first)) \
        .otherwise(_range_of(value, bounds[middle + 1:], first + middle + 1))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the row with the next higher ``doc_id``; the last gets the first's.

    Rows without a ``doc_id`` have no place in that order and are followed by themselves.
    The ids are cut into as many ranges as the session has shuffle partitions.
    Each range is sorted on its own, and the first row of the next one is sent
    along, so texts are shuffled once and no task sees them all.
    """
    lone, docs, spark = docs.where("doc_id IS NULL"), docs.where("doc_id IS NOT NULL"), docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = sorted(set(docs.select(F.percentile_approx("doc_id", shares)).first()[0] or []))
    place = _range_of(F.col("doc_id"), bounds)
    firsts = docs.groupBy(place.alias("part")).agg(F.min("doc_id")).sort("part").collect()
    # One row per range: the range before it, where its first row is needed too.
    sent = [(first, firsts[i - 1][0], i == 0) for i, (_, first) in enumerate(firsts)]
    ghosts = F.broadcast(spark.createDataFrame(sent, "first_id long, before int, wraps boolean"))
    here = F.struct(place.alias("part"), F.lit(False).alias("wraps"), F.lit(False).alias("ghost"))
    there = F.when(F.col("first_id").isNotNull(), F.struct(F.col("before").alias("part"), "wraps",
                                                           F.lit(True).alias("ghost")))
    placed = docs.join(ghosts, F.col("doc_id") == F.col("first_id"), "left") \
        .select(*docs.columns, F.explode(F.array_compact(F.array(here, there))).alias("at"))
    order = Window.partitionBy("at.part").orderBy("at.wraps", "doc_id", "at.ghost")
    followed = placed.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("NOT at.ghost").drop("at")
    return followed.unionByName(lone.withColumn("next", F.struct(*columns)))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``: how alike its fingerprint is to those of the
    edited text and of the next document.  A null text is an empty one.  Rows
    that repeat a ``doc_id`` follow each other; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts.withColumn("lanes", text_print(F.col("text"))), ["text", "lanes"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("next.text", half))
    found = pairs.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "lanes",
                         F.col("next.lanes").alias("next_lanes"), edited.alias("edited"))
    found = found.withColumn("edited_lanes", text_print(F.col("edited")))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        as_text(F.col("lanes")).alias("fingerprint"),
                        as_text(F.col("edited_lanes")).alias("edited_fingerprint"),
                        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
                        likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"))
