"""Prevent expensive column expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns behind an optimizer barrier so downstream steps reuse the computed values.

    Spark inlines a column's expression into every filter that references it, and moves it past an
    ``explode``. It does neither with generator output, so the columns are emitted via ``inline``.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.withColumn("_values", struct_col).select(
        *rows.columns, F.inline(F.array("_values"))
    )
