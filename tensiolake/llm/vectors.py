"""Checks and packing that the vector operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: no null or non-finite component, and not all zero."""
    x = F.transform(column, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0))


def by_size(batch: pd.DataFrame, column: str = "embedding") -> Iterator[pd.DataFrame]:
    """The batch's rows apart by their number of components; angles exist only between equal ones."""
    for _, part in batch.groupby(batch[column].map(len).to_numpy()):
        yield part


def unit_rows(vectors: pd.Series | list) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.array([np.asarray(v, float) for v in vectors])
    rows /= np.abs(rows).max(1, keepdims=True)  # squares of tiny or huge components stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
