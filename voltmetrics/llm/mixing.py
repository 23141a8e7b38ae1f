"""Mix sources to target weights, exactly to the word.

Documents get a random key from a hash of their id and are taken in key order
until their source's budget is spent; a budget above the source's size starts
further epochs.  The cut is found with two prefix sums: over the totals of key
ranges, then inside the one range that holds the cut.  All that is left of them
is one row per source, so deciding on documents moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmetrics.llm.small_tables import if_small
from voltmetrics.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]"
# Weights of the sources in code-point order (null last), repeated as needed.
WEIGHTS = (3, 1, 2)
# The mix's size as a share of all words, and the most often a source may be read.
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2
# Documents per key range, about.
RANGE_ROWS = 10_000


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _key() -> Column:
    return F.xxhash64(F.lit("mix"), F.col("doc_id"))


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``, in words, to ``(source, source_size, ...)``.

    Sources share ``TOTAL_SHARE`` of all words by weight.  A target stops at
    ``MOST_EPOCHS`` times the size of its source, and what that leaves over is
    shared by weight among the others, until none is above.  Taken in order of
    ``cap / weight``, the sources at their cap come first; the rest all get the
    same number of words per weight.  That level, worked out as if each source
    in turn were the first below its cap, is highest at the true one.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    cap = MOST_EPOCHS * F.col("source_size")
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(name) - 1, F.lit(len(WEIGHTS)))))
            .withColumn("cap", cap.cast("double"))
            .withColumn("level", (TOTAL_SHARE * F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "cap", "level"))


def find_cuts(docs: DataFrame) -> DataFrame:
    """One row per source: its size and target, whole ``epochs`` and the ``cut_key`` that ends the last one.

    ``cut_words`` of the ``cut_size`` words at the cut key are still taken.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select("source", _key().alias("key"), _size().alias("size")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                         F.count(F.lit(1)).alias("n")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    # A rest that rounds up to the whole source is one more epoch.
    full = (F.col("source_size") > 0) & (F.col("rest") == F.col("source_size"))
    sources = sources.withColumns({"epochs": F.col("epochs") + full.cast("long"),
                                   "rest": F.when(full, 0).otherwise(F.col("rest"))}).checkpoint()

    rank = (F.col("key") / F.lit(2.0 ** 64) + 0.5) * F.ceil(F.col("n") / RANGE_ROWS)
    budget = if_small(sources.select(F.col("source").alias("name"), "rest", "n"))
    ranged = sized.join(budget, F.col("source").eqNullSafe(F.col("name"))).select(
        "source", "rest", F.floor(rank).alias("range"), "key", "size")
    totals = ranged.groupBy("source", "rest", "range").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    held = totals.withColumn("left", F.col("rest") - upto + F.col("size")) \
        .where("left >= 0 AND left < size").select(F.col("source").alias("name"), F.col("range").alias("at"), "left")
    inside = ranged.join(if_small(held), F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("at"))) \
        .groupBy("source", "left", "key").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    cuts = inside.withColumn("words", F.col("left") - upto + F.col("size")).where("words >= 0 AND words < size") \
        .select(F.col("source").alias("name"), F.col("key").alias("cut_key"), F.col("words").alias("cut_words"),
                F.col("size").alias("cut_size"))
    return sources.join(cuts, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "cut_words", "cut_size")


def mix(docs: DataFrame) -> DataFrame:
    """Every document as ``row``, with ``size``, ``source_size``, ``target`` and ``taken``, in words.

    ``taken`` counts repeats.  Each source's sum of ``taken`` is its target,
    rounded; one document per source is taken in part.  Rows that repeat a
    ``doc_id`` are taken or cut alike.  Documents without words are never taken.
    """
    cuts = if_small(find_cuts(docs).withColumnRenamed("source", "name"))
    rows = docs.select(F.struct("*").alias("row"), "source", _key().alias("key"), _size().alias("size"))
    last = F.when(F.col("key") < F.col("cut_key"), F.col("size")) \
        .when(F.col("key") == F.col("cut_key"), F.floor(F.col("size") * F.col("cut_words") / F.col("cut_size"))) \
        .otherwise(0)
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "size", "source_size", "target", (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all columns of ``docs``.

    The document at a source's cut ends after its last word taken, and its
    ``n_chars``, if there is one, follows.
    """
    words = F.when(F.col("nth") < F.floor(F.col("taken") / F.col("size")), F.col("size")) \
        .otherwise(F.col("taken") % F.col("size"))
    copies = mix(docs).where("taken > 0").select("row", "size", "taken", F.explode(
        F.sequence(F.lit(0), (F.ceil(F.col("taken") / F.col("size")) - 1).cast("int"))).alias("nth"))
    start = F.concat(F.lit(f"^(?:{GAP}*+{WORD}+){{"), words.cast("string"), F.lit("}+"))
    text = F.when(words == F.col("size"), F.col("row.text")).otherwise(F.regexp_substr("row.text", start))
    changed = copies.withColumn("row", F.col("row").withField("text", text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("row", F.col("row").withField("n_chars", F.char_length("row.text").cast("long")))
    return changed.select("row.*")
