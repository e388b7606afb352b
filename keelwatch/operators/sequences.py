"""Skew-tolerant lead, lag and running aggregates.

A standard window sorts all rows for a key in a single task, and one year or hot ticker can account
for a third of the data. These operators split hot keys into blocks by sequence number range, apply
a window within each block, and propagate results across blocks using a few rows per block. The
results match those of a standard window.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keelwatch.limits import max_group_rows
from keelwatch.operators.lookup import find_hot_keys, null_safe_join

_MAX_BLOCK_BITS = 21

# Scores are bucketed into logarithmic bands, each about 1.6% of the score's magnitude wide.
_BANDS_PER_E_FOLD = 64


def compute_block_shifts(df: DataFrame, sequence_col: str) -> list[int]:
    """Return the right shifts that map a unique ``sequence_col`` to nested blocks, finest first.

    The bits of the sequence range are divided evenly among the levels, so block size is at most
    about the square root of the range and never exceeds 2 ** 21. If all rows fit in a single
    task, the result is empty and the operators use standard windows.
    """
    row_count, min_seq, max_seq = df.agg(
        F.count("*"), F.min(sequence_col), F.max(sequence_col)
    ).first()
    return (
        shifts_for_range(min_seq, max_seq)
        if row_count > max_group_rows(df.sparkSession)
        else []
    )


def shifts_for_range(min_seq: int, max_seq: int) -> list[int]:
    """Return the block shifts for a known sequence range. See ``compute_block_shifts``."""
    num_bits = (max_seq - min_seq).bit_length()
    num_levels = max(2, math.ceil(num_bits / _MAX_BLOCK_BITS))
    return [math.ceil(num_bits * level / num_levels) for level in range(1, num_levels)]


def with_adjacent_row(
    df: DataFrame,
    output_col: str,
    values: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    shifts: Sequence[int] | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Add ``output_col``, a struct of ``values`` from the key's next (or previous) row.

    ``order`` must end with the unique sequence column. The struct is null if there is no such row.
    Each row is shuffled once. An initial pass detects hot keys and derives ``shifts`` for them if
    none are provided. A few columns of the hot keys' rows are read one more time.
    """
    with_struct = df.withColumn("_head", F.struct(*values))
    flagged, shifts = _flag_hot_keys(with_struct, keys, order[-1], shifts)
    linked = _link_blocks(flagged, values, keys, order, shifts, backwards)
    return linked.select(*df.columns, F.col("_neighbour").alias(output_col))


def with_prefix_sums(
    df: DataFrame,
    values: Sequence[str],
    keys: Sequence[str],
    sequence_col: str,
    shifts: Sequence[int],
) -> DataFrame:
    """Add ``<value>_before``, the exclusive prefix sum per key, ordered by ``sequence_col``.

    ``df`` is read up to three times, so cache or materialize it first.
    """
    flagged, shifts = _flag_hot_keys(df, keys, sequence_col, shifts)
    block_cols = _block_columns([F.shiftright(sequence_col, shift) for shift in shifts])
    totals = _prefix_sums_by_block(
        flagged.withColumns(block_cols), values, keys, [sequence_col, *block_cols]
    )
    return totals.drop("_busy", *block_cols)


def with_prefix_sums_by_score(
    df: DataFrame, values: Sequence[str], keys: Sequence[str], order: str
) -> DataFrame:
    """Like ``with_prefix_sums``, but ordered by a non-null score that must be unique per key."""
    band = F.floor(F.signum(order) * F.log1p(F.abs(order)) * _BANDS_PER_E_FOLD)
    banded = df.withColumn("_band", band)
    return _prefix_sums_by_block(banded, values, keys, [order, "_band"]).drop("_band")


def with_preceding_top_n(
    df: DataFrame,
    value_col: str,
    n: int,
    keys: Sequence[str],
    sequence_col: str,
    shifts: Sequence[int],
) -> DataFrame:
    """Add ``best_before``, the top ``n`` values of the key's preceding rows in descending order.

    The second-highest preceding value is the running maximum of ``least(value, preceding max)``,
    and likewise for lower ranks, so only one sort is needed. ``df`` is read twice, and
    ``value_col`` must be non-null.
    """
    partition_cols = list(keys)
    if shifts:
        partition_cols.append("_block")
        block_id = F.shiftright(sequence_col, shifts[0]).alias("_block")
        row_number = F.row_number().over(
            Window.partitionBy(*keys, block_id).orderBy(F.desc(value_col))
        )
        block_top_n = df.select(
            *keys, sequence_col, value_col, row_number.alias("_place")
        )
        block_top_n = block_top_n.filter(F.col("_place") <= n).drop("_place")
        preceding_top_n = (
            with_preceding_top_n(
                block_top_n, value_col, n, keys, sequence_col, shifts[1:]
            )
            .groupBy(*keys, block_id)
            .agg(F.min_by("best_before", sequence_col).alias("best_before"))
            .select(*partition_cols, F.explode("best_before").alias(value_col))
        )
        df = df.select("*", block_id).unionByName(
            preceding_top_n, allowMissingColumns=True
        )

    window = _preceding_rows_window(partition_cols, sequence_col)
    top_n_cols = [f"_best{i}" for i in range(n)]
    candidate = F.col(value_col)
    for name in top_n_cols:
        df = df.withColumn(name, F.max(candidate).over(window))
        candidate = F.when(F.col(name).isNotNull(), F.least(value_col, name))
    return (
        df.filter(F.col(sequence_col).isNotNull())
        .withColumn("best_before", F.array_compact(F.array(*top_n_cols)))
        .drop("_block", *top_n_cols)
    )


def _flag_hot_keys(
    df: DataFrame, keys: Sequence[str], sequence_col: str, shifts: Sequence[int] | None
) -> tuple[DataFrame, Sequence[int]]:
    """Return ``df`` with hot keys flagged in ``_busy``, and the shifts (empty if none are hot)."""
    bounds = F.min(sequence_col).alias("_low"), F.max(sequence_col).alias("_high")
    hot_keys = find_hot_keys(df, keys, *bounds) if shifts is None or shifts else None
    if hot_keys is None:
        return df, []
    shifts = shifts or shifts_for_range(
        *hot_keys.agg(F.min("_low"), F.max("_high")).first()
    )
    flags = hot_keys.select(*keys, F.lit(True).alias("_busy"))
    return null_safe_join(df, F.broadcast(flags), keys, "left"), shifts


def _block_columns(exprs: Sequence[Column]) -> dict[str, Column]:
    """Build the block ID columns. They are null for non-hot keys, which are not split."""
    return {f"_block{i}": F.when(F.col("_busy"), expr) for i, expr in enumerate(exprs)}


def _prefix_sums_by_block(
    df: DataFrame, values: Sequence[str], keys: Sequence[str], level_cols: Sequence[str]
) -> DataFrame:
    """Compute exclusive prefix sums using a window per block.

    ``level_cols`` lists the order column, then the block columns from finest to coarsest. The
    total of all preceding blocks is added to each block as a synthetic row that sorts first.
    """
    order, *block_cols = level_cols
    if block_cols:
        block_rows = df.filter(F.col(block_cols[0]).isNotNull())
        subtotals = block_rows.groupBy(*keys, *block_cols).agg(
            *(F.sum(v).alias(v) for v in values)
        )
        block_offsets = _prefix_sums_by_block(
            subtotals, values, keys, block_cols
        ).select(*keys, *block_cols, *(F.col(f"{v}_before").alias(v) for v in values))
        df = df.unionByName(block_offsets, allowMissingColumns=True)

    window = _preceding_rows_window([*keys, *block_cols], order)
    totals = {
        f"{v}_before": F.coalesce(F.sum(v).over(window), F.lit(0)) for v in values
    }
    return df.withColumns(totals).filter(F.col(order).isNotNull())


def _link_blocks(
    df: DataFrame,
    values: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    shifts: Sequence[int],
    backwards: bool,
) -> DataFrame:
    """Add ``_neighbour``, the ``_head`` struct of the next row in the sort direction.

    The next block's first row is added to each block as a synthetic row that sorts last. These
    boundary rows are found recursively, using one row per block.
    """
    *prefix_cols, sequence_col = order
    first_by, direction = (
        (F.max_by, F.desc_nulls_last) if backwards else (F.min_by, F.asc_nulls_last)
    )
    block_cols = {}
    if shifts:
        block_id = F.shiftright(sequence_col, shifts[0])
        parent_shifts = [s - shifts[0] for s in shifts[1:]]
        first_row = F.struct(
            *(first_by(f"_head.{v}", sequence_col).alias(v) for v in values)
        ).alias("_head")
        by_block = df.filter("_busy").groupBy(
            *keys, "_busy", *prefix_cols, block_id.alias(sequence_col)
        )
        block_cols = _block_columns([*map(F.col, prefix_cols), block_id])
        boundary_rows = (
            _link_blocks(
                by_block.agg(first_row), values, keys, order, parent_shifts, backwards
            )
            .select(*keys, *order, "_neighbour")
            .toDF(*keys, *block_cols, "_head")
        )
        df = df.withColumns(block_cols).unionByName(
            boundary_rows, allowMissingColumns=True
        )

    block_window = Window.partitionBy(*keys, *block_cols).orderBy(
        *map(direction, order)
    )
    linked = df.withColumn("_neighbour", F.lead("_head").over(block_window))
    return linked.filter(F.col(sequence_col).isNotNull())


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_first(order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
