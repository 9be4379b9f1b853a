"""Embedding columns: which of them are usable, and their rows as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether an array holds numbers alone: not null or empty, no null, NaN or infinite component."""
    finite = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(rows: pd.Series, width: int, dtype=np.float64) -> np.ndarray:
    """A column of arrays as a matrix of ``width`` columns; shorter ones end in zeros."""
    out = np.zeros((len(rows), width), dtype=dtype)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out
