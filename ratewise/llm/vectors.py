"""Vectors of integers in Spark tasks, and totals that the tasks add up together."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components of this size and more could overflow a squared distance in 64 bits.
TOO_LARGE = 1 << 27


def integer_vectors(df: DataFrame, vector_col: str, dims: int, keep: tuple[str, ...],
                    scale: int = 1024) -> DataFrame:
    """The columns ``keep`` and ``vector``, each component x as the integer floor(scale * x).

    Left out are rows whose vector is null, has another length than ``dims`` or holds a
    component that is null, not finite, or ``TOO_LARGE`` when scaled.
    """
    vector = F.col(vector_col)
    fits = F.forall(vector, lambda x: F.abs(x.cast("double") * scale) < TOO_LARGE)
    return (df.where((F.size(vector) == dims) & fits)
            .select(*keep, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
                    .alias("vector")))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of vectors as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def add_groups(totals: np.ndarray, group: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of ``totals`` that its group names."""
    if len(group):
        order = np.argsort(group, kind="stable")
        group = group[order]
        start = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        totals[group[start]] += np.add.reduceat(rows[order], start, axis=0)


def totals_over(df: DataFrame, shape: tuple[int, ...],
                add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum of what ``add`` puts into an array of zeros for each batch of rows.

    A task adds up its own batches and hands on one array; the driver gets a number per
    element, however many rows there are.
    """
    def per_task(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            add(totals, batch)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])],
                                         ["place", "total"])

    summed = df.mapInArrow(per_task, "place long, total long").groupBy("place").agg(F.sum("total"))
    result = np.zeros(shape, np.int64)
    for place, total in summed.collect():
        result.flat[place] = total
    return result
