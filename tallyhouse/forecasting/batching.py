"""Run vectorized NumPy solvers over Arrow batches of time series."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

import tallyhouse.forecasting
from tallyhouse.schema import to_ddl

# Pickle solvers by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(tallyhouse.forecasting)

Solver = Callable[[np.ndarray], Mapping[str, np.ndarray]]

# Batches are large enough to amortize NumPy overhead and small enough to bound solver memory.
VALUES_PER_CALL = 25_000
MIN_SERIES_PER_CALL = 8


def solve_in_batches(
    y: Column, solver: Solver, field_types: Mapping[str, str]
) -> Column:
    """Solve each array in ``y``, returning a struct of ``field_types``, or null for a null array.

    ``solver`` takes a matrix of equal-length series, one per row, and returns an array per field
    with one entry or row per series. Batching series is much cheaper than a grouped map, which
    would build a DataFrame for every few dozen values.
    """

    def solve_batch(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().fill_null(0).to_numpy()
        batches = list(_batch_indices_by_length(lengths))
        if not batches:
            return pa.nulls(len(histories))
        results = []
        for indices in batches:
            fit = solver(
                histories.take(indices).flatten().to_numpy().reshape(len(indices), -1)
            )
            fields = [_to_arrow(fit[name]) for name in field_types]
            results.append(pa.StructArray.from_arrays(fields, list(field_types)))

        input_indices = np.concatenate(batches)
        result_indices = np.zeros(len(histories), dtype=np.int64)
        result_indices[input_indices] = np.arange(len(input_indices))
        return pa.concat_arrays(results).take(
            pa.array(result_indices, mask=lengths == 0)
        )

    return arrow_udf(solve_batch, to_ddl(field_types))(y)


def _batch_indices_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of row indices for non-empty series of equal length."""
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        batch_size = max(VALUES_PER_CALL // length, MIN_SERIES_PER_CALL)
        yield from np.split(indices, range(batch_size, len(indices), batch_size))


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
