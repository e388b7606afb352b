"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.session import materialize

# A quantile's rank error is at most 1/5,000 of the group size.
_QUANTILE_ACCURACY = 5_000

# Exact up to 32,768 companies; beyond that the standard error is 0.55%.
_THETA_LG_NOM_ENTRIES = 15

# The count error is below 0.1% of all messages, so a 0.75% threshold keeps every ticker with at
# least 1% of messages and none with less than 0.5%. At most 200 tickers can reach the threshold.
_MAX_TRACKED_TICKERS = 4_000
_HEAVY_HITTER_MIN_SHARE = 0.0075
_MAX_HEAVY_HITTERS = 200

_SKETCH_MERGE_BUCKETS = 256


def quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the non-null ``count`` and approximate ``quantile`` per group and ``percentile``.

    Groups with only null values are omitted.
    """
    approx_quantiles = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), approx_quantiles)
    return (
        df.groupBy(*group_cols)
        .agg(F.count(value_col).alias("count"), quantile_map.alias("quantiles"))
        .select(
            *group_cols, "count", F.explode("quantiles").alias("percentile", "quantile")
        )
        .select(*group_cols, "percentile", "count", "quantile")
    )


def estimate_distinct_companies(messages: DataFrame) -> DataFrame:
    """Count messages and estimate distinct companies per year, plus a total row with a null year.

    A theta sketch keeps the smallest hashes, so duplicate messages do not affect the estimate.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("ticker"), _THETA_LG_NOM_ENTRIES)
    merge_aggs = (
        F.zeroifnull(F.sum("messages")).alias("messages"),
        F.theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES).alias("sketch"),
    )
    bucket_sketches = messages.groupBy("year", _merge_bucket()).agg(
        F.count("*").alias("messages"), sketch.alias("sketch")
    )
    yearly_sketches = materialize(bucket_sketches.groupBy("year").agg(*merge_aggs))
    return yearly_sketches.unionByName(
        yearly_sketches.agg(*merge_aggs), allowMissingColumns=True
    ).select("year", "messages", F.theta_sketch_estimate("sketch").alias("companies"))


def find_heavy_hitters(messages: DataFrame) -> DataFrame:
    """Return tickers with about 1% or more of all messages, and their estimated message counts.

    The final merge groups by a constant key because Spark fails when combining zero sketches.
    """
    accumulate = F.expr(f"approx_top_k_accumulate(ticker, {_MAX_TRACKED_TICKERS})")
    combine = F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TICKERS})")
    estimate = F.expr(f"approx_top_k_estimate(sketch, {_MAX_HEAVY_HITTERS})")
    return (
        messages.groupBy(_merge_bucket())
        .agg(accumulate.alias("sketch"), F.count("*").alias("messages"))
        .groupBy(F.lit("all"))
        .agg(combine.alias("sketch"), F.sum("messages").alias("total_messages"))
        .select(F.inline(estimate), "total_messages")
        .toDF("ticker", "messages", "total_messages")
        .filter(F.col("messages") >= F.col("total_messages") * _HEAVY_HITTER_MIN_SHARE)
    )


def _merge_bucket() -> Column:
    """Return the bucket id for a two-stage sketch merge.

    Merging within buckets first gives the final task one sketch per bucket instead of one per file.
    """
    return F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
