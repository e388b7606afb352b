"""Exact medians for groups that are too large for a single task.

Spark's ``median`` collects every distinct value of a group in one buffer. This module uses
approximate quantiles to narrow each group to the values near its median, then locates the exact
median with cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.limits import max_group_rows
from keelwatch.operators.lookup import join_lookup, null_safe_join
from keelwatch.session import materialize

_SKETCH_ACCURACY = 1000
_NUM_BUCKETS = 200


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the exact ``median`` of the non-null values in each group.

    For an even count, the median is the mean of the two middle values. Each iteration buckets a
    group's candidates by approximate quantiles and keeps the buckets that contain a median
    position, until the remaining candidates fit in a single task.
    """
    non_null = df.dropna(subset=value_col)
    candidates = materialize(
        non_null.groupBy(*group_cols, value_col).agg(F.count("*").alias("_copies"))
    )
    row_count = F.sum("_copies")
    median_positions = materialize(
        candidates.groupBy(*group_cols).agg(
            F.floor((row_count + 1) / 2).alias("_lower"),
            (F.floor(row_count / 2) + 1).alias("_upper"),
            F.count("*").alias("_distinct"),
        )
    )
    exceeds_limit = F.col("_distinct") > max(max_group_rows(df.sparkSession), 2)
    while not median_positions.filter(exceeds_limit).isEmpty():
        candidates, median_positions = _narrow_candidates(
            candidates, median_positions, group_cols, value_col
        )

    cumulative_count = F.sum("_copies").over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    )
    lower, upper = (
        F.min(F.when(F.col("_position") >= F.col(position_col), F.col(value_col)))
        for position_col in ("_lower", "_upper")
    )
    return (
        null_safe_join(
            candidates.withColumn("_position", cumulative_count),
            median_positions,
            group_cols,
        )
        .groupBy(*group_cols)
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def _narrow_candidates(
    candidates: DataFrame,
    median_positions: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates in the median buckets and the median positions relative to them."""
    quantiles = [i / _NUM_BUCKETS for i in range(1, _NUM_BUCKETS)]
    boundaries = candidates.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, quantiles, _SKETCH_ACCURACY).alias("_cuts")
    )
    bucket_id = F.size(F.filter("_cuts", lambda boundary: boundary < F.col(value_col)))
    buckets = (
        join_lookup(candidates, boundaries, group_cols)
        .groupBy(*group_cols, bucket_id.alias("_slice"))
        .agg(
            F.sum("_copies").alias("_copies"),
            F.count("*").alias("_values"),
            F.min(value_col).alias("_from"),
            F.max(value_col).alias("_to"),
        )
        .withColumn(
            "_end",
            F.sum("_copies").over(Window.partitionBy(*group_cols).orderBy("_slice")),
        )
    )
    bucket_start = F.col("_end") - F.col("_copies")
    median_bounds = materialize(
        null_safe_join(
            buckets,
            median_positions.select(*group_cols, "_lower", "_upper"),
            group_cols,
        )
        .filter((F.col("_end") >= F.col("_lower")) & (bucket_start < F.col("_upper")))
        .groupBy(*group_cols)
        .agg(
            (F.min("_lower") - F.min(bucket_start)).alias("_lower"),
            (F.min("_upper") - F.min(bucket_start)).alias("_upper"),
            F.sum("_values").alias("_distinct"),
            F.min("_from").alias("_from"),
            F.max("_to").alias("_to"),
        )
    )
    in_range = join_lookup(candidates, median_bounds, group_cols).filter(
        F.col(value_col).between(F.col("_from"), F.col("_to"))
    )
    return materialize(in_range.select(*candidates.columns)), median_bounds
