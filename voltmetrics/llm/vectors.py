"""Vectors as integers: what the jobs on embeddings share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components are kept in steps of 1 / SCALE, rounded down.
SCALE = 256


def with_integers(table: DataFrame, column: str = "embedding") -> DataFrame:
    """The vector as ``values``, an array of longs ``floor(SCALE * x)``, and all other columns as ``row``.

    Rows whose vector is null, empty, or holds a null or non-finite component are left out.
    """
    unusable = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    values = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE))
    others = F.struct(*[F.col(f"`{name}`") for name in table.columns if name != column])
    return table.where((F.size(column) > 0) & ~unusable).select(others.alias("row"), values.alias("values"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow column, one a row; vectors of different lengths are an error."""
    flat, lengths = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("the vectors of a table must have the same number of components")
    return flat.reshape(len(lengths), -1)
