"""Read the sources with their declared schemas.

A source is either a Parquet dataset ``<root>/<name>.parquet`` or, when the
root is given as ``catalog:<database>``, the catalog table ``<database>.<name>``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from voltmetrics import schemas


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = schemas.SOURCES[name]
    if root.startswith("catalog:"):
        df = spark.table(f"{root[len('catalog:'):]}.{name}")
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Sources:
    """Lazy access to every source under one root; each attribute is a fresh scan."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.SOURCES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]
