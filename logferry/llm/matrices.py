"""Helpers for passing dense matrices between Spark and NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_MATRIX_ROW_SCHEMA = "row bigint, cells array<double>"


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a float64 matrix."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_matrices(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices that `batch_fn` returns over all batches of rows.

    Each partition sums its batches, and the partial sums are merged by matrix row after a shuffle.
    The driver therefore collects one matrix, regardless of the number of partitions.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        )
        yield _nonzero_rows(total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _nonzero_rows(_accumulate_rows(batches, shape))

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    partial_sums = rows.coalesce(n_cores).mapInArrow(sum_partition, _MATRIX_ROW_SCHEMA)
    sums = partial_sums.repartition("row").mapInArrow(
        merge_partial_sums, _MATRIX_ROW_SCHEMA
    )
    return _accumulate_rows(sums.toArrow().to_batches(), shape)


def _nonzero_rows(matrix: np.ndarray) -> pa.RecordBatch:
    row_indices = np.flatnonzero(matrix.any(axis=1))
    return pa.record_batch({"row": row_indices, "cells": as_lists(matrix[row_indices])})


def _accumulate_rows(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape)
    for batch in batches:
        if batch.num_rows:
            np.add.at(matrix, batch["row"].to_numpy(), as_matrix(batch["cells"]))
    return matrix
