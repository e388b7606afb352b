"""Join a large, skewed table to a lookup table whose size is not known in advance."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from keelwatch.limits import max_broadcast_bytes, max_group_rows
from keelwatch.session import materialize

# Any key outside the 10,000 most frequent holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

_MAX_IN_LIST_VALUES = 1000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key, using null-safe equality.

    The lookup is materialized and its size estimated first. If it fits the broadcast limit, ``df``
    is not shuffled. Otherwise only the lookup rows for hot keys (see ``find_hot_keys``) are
    broadcast, and the rest use a shuffle join. Pass ``skewed=False`` if ``df`` cannot have hot
    keys. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = lookup_df.agg(estimate_size_bytes(lookup_df)).first()[0]
    return join_sized_lookup(df, lookup_df, size_bytes, join_keys, how, skewed)


def join_sized_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    size_bytes: int,
    join_keys: Sequence[str],
    how: str,
    skewed: bool,
) -> DataFrame:
    """Like ``join_lookup``, for a materialized lookup already sized by ``estimate_size_bytes``."""
    if size_bytes <= max_broadcast_bytes(df.sparkSession):
        return null_safe_join(df, F.broadcast(lookup_df), join_keys, how)

    hot_keys_df = find_hot_keys(df, join_keys) if skewed else None
    if hot_keys_df is None:
        return null_safe_join(df, lookup_df, join_keys, how)
    hot_df, cold_df = _split_by_hot_keys(df, hot_keys_df)
    hot_lookup_df, cold_lookup_df = _split_by_hot_keys(lookup_df, hot_keys_df)
    return null_safe_join(
        hot_df, F.broadcast(hot_lookup_df), join_keys, how
    ).unionByName(null_safe_join(cold_df, cold_lookup_df, join_keys, how))


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame | None:
    """Return up to 10,000 keys that exceed the per-task row limit, or None if there are none.

    Any additional ``agg_exprs`` are computed per key in the same pass.
    """
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("_rows"), *agg_exprs)
    hot_keys_df = key_counts.filter(F.col("_rows") > max_group_rows(df.sparkSession))
    top_keys_df = (
        hot_keys_df.orderBy(F.desc("_rows")).limit(_MAX_HOT_KEYS).drop("_rows")
    )
    rows = top_keys_df.collect()
    return (
        materialize(df.sparkSession.createDataFrame(rows, top_keys_df.schema))
        if rows
        else None
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def pruning_filter(keys_df: DataFrame, col_name: str) -> Column:
    """Build a predicate on ``col_name`` that matches at least the non-null values in ``keys_df``.

    It is pushed down to another table's scan to prune partitions and row groups before a join.
    With more than 1,000 values there is little to prune, so it matches every row.
    """
    values = keys_df.select(col_name).dropna().distinct().take(_MAX_IN_LIST_VALUES + 1)
    if len(values) > _MAX_IN_LIST_VALUES:
        return F.lit(True)
    return F.col(col_name).isin([value for (value,) in values])


def build_prefilter(
    keys_df: DataFrame, col_name: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free transform that drops rows whose ``col_name`` is not in ``keys_df``.

    A short value list is pushed down to the scan, and a longer one uses a broadcast semi join if
    it fits the limit. Otherwise the transform is a no-op, so it must be followed by an exact join.
    """
    values_df = keys_df.select(col_name)
    row_count, size_bytes = values_df.agg(
        F.count("*"), estimate_size_bytes(values_df)
    ).first()
    if row_count <= _MAX_IN_LIST_VALUES:
        predicate = pruning_filter(values_df, col_name)
        return lambda df: df.filter(predicate)
    if size_bytes <= max_broadcast_bytes(keys_df.sparkSession):
        return lambda df: df.join(F.broadcast(values_df), col_name, "left_semi")
    return lambda df: df


def _split_by_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys and all other rows, without a shuffle."""
    broadcast_keys = F.broadcast(hot_keys_df)
    return (
        null_safe_join(df, broadcast_keys, hot_keys_df.columns, "left_semi"),
        null_safe_join(df, broadcast_keys, hot_keys_df.columns, "left_anti"),
    )


def estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    fields = df.schema.fields
    fixed_size = F.lit(16 * (len(fields) + 1))
    variable_sizes = [size for size in map(_variable_bytes, fields) if size is not None]
    return F.zeroifnull(F.sum(sum(variable_sizes, fixed_size)))


def _variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        element_type = field.dataType.elementType
        words_per_element = (
            len(element_type) + 2 if isinstance(element_type, StructType) else 1
        )
        return F.zeroifnull(F.array_size(field.name)) * 8 * words_per_element
    return None
