"""Count the tokens of each document in flat token files that have no index.

A token file is a run of little-endian ids in which an end-of-document id
closes each document.  The files are cut into blocks that are searched side by
side; a prefix scan over one row per block then says which document a block
begins in and where that document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmetrics.session import shared_dir

BLOCK_TOKENS = 1 << 23


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and local name of a path as Spark writes it."""
    scheme, colon, rest = path.partition(":")
    if not colon:
        return fs.LocalFileSystem(), path
    names = {"s3a": "s3", "s3n": "s3"}
    return fs.FileSystem.from_uri(f"{names.get(scheme, scheme)}://{rest.removeprefix('//')}")


def separators(spark: SparkSession, files: list[str] | str, separator: int, dtype: str = "<u2",
               block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per block: ``path, block, size`` (tokens) and ``ends``, the positions of separators in the file."""
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = open_path(path)
                with system.open_input_file(name) as source:
                    source.seek(block * block_tokens * width)
                    data = source.read(block_tokens * width)
                ids = np.frombuffer(data, dtype, len(data) // width)
                ends = np.flatnonzero(ids == separator) + block * block_tokens
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([len(ids)]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "block", "size", "ends"])

    # Only names and lengths are read here: the column of contents is pruned.
    listed = spark.read.format("binaryFile").load(files).select("path", "length").where(F.col("length") >= width)
    last = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = listed.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    return blocks.repartition("path", "block").mapInArrow(run, "path string, block long, size long, ends array<long>")


def document_tokens(spark: SparkSession, files: list[str] | str, separator: int, dtype: str = "<u2",
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, document, start, n_tokens)`` of every document in the files, separators not counted.

    ``document`` numbers the documents of a file from 0.  Two separators in a
    row hold an empty document; tokens after the last separator are one more
    document; an empty file has none.  Bytes short of a whole id at the end of
    a file are ignored.
    """
    shared_dir(spark)
    found = separators(spark, files, separator, dtype, block_tokens).checkpoint()
    # The scan carries one row per block, without the positions: small even for a very large file.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("path").orderBy(F.desc("block"))
    carried = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("end")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("document"),
        (F.coalesce(F.max("end").over(before), F.lit(-1)) + 1).alias("start"),
        (F.row_number().over(after) == 1).alias("is_last"))
    length = F.col("block") * block_tokens + F.col("size")
    open_end = F.coalesce(F.array_max("ends") + 1, F.col("start")) < length
    ends = F.when(F.col("is_last") & open_end, F.concat("ends", F.array(length))).otherwise(F.col("ends"))
    starts = F.concat(F.array("start"), F.transform("ends", lambda end: end + 1))
    return (found.join(carried, ["path", "block"]).withColumn("starts", starts)
            .select("path", "document", "starts", F.posexplode(ends).alias("nth", "end"))
            .select("path", (F.col("document") + F.col("nth")).alias("document"), "end",
                    F.get("starts", F.col("nth")).alias("start"))
            .select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens")))
