"""Relational sink and partitioned relational source.

``replace_jdbc_table`` replaces a table's content (never appends) with inserts
sent in batches from every partition; a write error propagates.
``read_time_ranges`` reads a relation in parallel ranges of a time column: one
predicate per range, with the first range open below and also taking the null
values, and the last open above, so that no row is lost or read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 5000


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_rows: int = BATCH_ROWS, truncate: bool = True) -> None:
    """Overwrite ``table`` over JDBC in batches of ``batch_rows`` rows.

    With ``truncate`` the table definition is kept and its rows replaced;
    otherwise the table is dropped and recreated from the DataFrame schema.
    """
    (df.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", batch_rows).option("truncate", str(truncate).lower())
     .options(**(properties or {}))
     .mode("overwrite").save())


def _ts(value: dt.datetime, keyword: str = "TIMESTAMP") -> str:
    return f"{keyword} '{value.isoformat(sep=' ')}'"


def time_range_predicates(column: str, lower: dt.datetime, upper: dt.datetime,
                          parts: int, keyword: str = "TIMESTAMP") -> list[str]:
    """SQL predicates splitting ``column`` into ``parts`` ranges that cover every row once.

    ``keyword`` types the literals: ``TIMESTAMP`` for a remote database,
    ``TIMESTAMP_NTZ`` for a Spark relation with time-zone-free timestamps.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    step = (upper - lower) / parts
    bounds = [lower + step * i for i in range(1, parts)]
    if not bounds:
        return ["1 = 1"]
    preds = [f"({column} < {_ts(bounds[0], keyword)} OR {column} IS NULL)"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"({column} >= {_ts(lo, keyword)} AND {column} < {_ts(hi, keyword)})")
    preds.append(f"({column} >= {_ts(bounds[-1], keyword)})")
    return preds


def read_time_ranges(spark: SparkSession, url: str, table: str, column: str, lower: dt.datetime,
                     upper: dt.datetime, parts: int, properties: dict | None = None) -> DataFrame:
    """A JDBC relation read as ``parts`` parallel range queries on ``column``."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    return spark.read.jdbc(url, table, predicates=time_range_predicates(column, lower, upper, parts),
                           properties=props)


def read_ranges_of(df: DataFrame, column: str, lower: dt.datetime, upper: dt.datetime,
                   parts: int) -> DataFrame:
    """The same range split over any relation: one filtered scan per range, unioned.

    Each range filter reaches the scan, so a columnar source only reads the row
    groups whose statistics overlap the range.
    """
    preds = time_range_predicates(column, lower, upper, parts, keyword="TIMESTAMP_NTZ")
    pieces = [df.where(p) for p in preds]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out
