"""Helpers for vectorized processing of Arrow text batches as flat numpy arrays."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch.session import distribute_library

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2 * 1024 * 1024


class Ragged(NamedTuple):
    """A ragged array in a flat buffer: sequence i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype=np.uint8) -> "Ragged":
        """View a string or binary array as sequences of ``dtype``. Nulls are treated as empty."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """View numeric lists as a ragged array. Null lists are treated as empty."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(array.flatten().to_numpy(), lengths)

    @property
    def size(self) -> int:
        """The number of sequences."""
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(self.size), self.lengths)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices) -> "Ragged":
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def sums(self) -> np.ndarray:
        """Return the sum of each integer sequence."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])
        return np.diff(prefix_sums[self.bounds])

    def to_binary(self) -> pa.LargeBinaryArray:
        offsets = pa.py_buffer(self.bounds * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and cap Arrow batches at 2 MiB unless already configured.

    Intermediate arrays are many times larger than a batch's text, so Spark's default of 64 MiB
    could run a worker out of memory.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, _DEFAULT_BATCH_BYTES)


def valid_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def text_digest(name: str = "text") -> Column:
    """Return the MD5 digest of a text column, for use as a compact join or grouping key."""
    return F.md5(F.coalesce(F.col(name).cast("string"), F.lit("")))


def with_text_results(
    docs: DataFrame, schema: str, batch_fn: Callable[[Ragged], tuple]
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names.

    ``batch_fn`` receives a batch of ``text`` values as UTF-8 and returns one array per column. No
    other column is sent to Python.
    """
    result_type = StructType.fromDDL(schema)
    names = result_type.names

    @F.arrow_udf(result_type)
    def text_results(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(batch_fn(Ragged.from_binary(texts)), names)

    prepare_workers(docs.sparkSession)
    results = text_results(valid_text())
    return docs.withColumns({name: results[name] for name in names})


def stashed_column_names(docs: DataFrame) -> list[str]:
    """Return the temporary names that ``stash_columns`` gives the columns of ``docs``."""
    return [f"_aside{i}" for i in range(len(docs.columns))]


def stash_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Rename all columns to avoid collisions with working columns, keeping a copy of ``names``."""
    return docs.select("*", *names).toDF(*stashed_column_names(docs), *names)


def restore_columns(
    stashed_df: DataFrame, docs: DataFrame, /, **columns: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``stashed_df``, adding or replacing ``columns``."""
    stashed_cols = zip(docs.columns, map(F.col, stashed_column_names(docs)))
    selected = {name.lower(): value.alias(name) for name, value in stashed_cols}
    selected |= {name: value.alias(name) for name, value in columns.items()}
    return stashed_df.select(*selected.values())
