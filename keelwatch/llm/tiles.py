"""Partition the pairwise comparisons within a large group into tiles of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEY = ("low_strip", "high_strip")


def with_tiles(df: DataFrame, n_strips: Column) -> DataFrame:
    """Replicate each row to the tiles that pair its ``strip`` with the first ``n_strips`` strips.

    A group's rows are partitioned into strips, and a tile is a pair of strips. Two rows are thus
    compared in exactly one tile, and no task holds more than two strips regardless of group size.
    """
    other_strip = F.explode(F.sequence(F.lit(0), n_strips - 1))
    replicated = df.filter(n_strips > 0).withColumn("_other", other_strip)
    key_columns = F.least("strip", "_other"), F.greatest("strip", "_other")
    return replicated.withColumns(dict(zip(TILE_KEY, key_columns))).drop("_other")


def tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two strips and a mask of the pairs to compare."""
    low, high = (tile[name][0].as_py() for name in TILE_KEY)
    strips = tile["strip"].to_numpy()
    left = np.flatnonzero(strips == low)
    right = np.flatnonzero(strips == high)
    return left, right, (left[:, None] < right) | (low != high)
