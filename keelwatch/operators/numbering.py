"""Assign globally ordered row indexes without shuffling all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.session import materialize

# monotonically_increasing_id stores the row index in the low 33 bits and the partition ID above.
_ROW_INDEX_BITS = 33


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based row index as ``output_col``. ``order_cols`` must uniquely identify a row.

    Rows are range-partitioned, sorted and materialized. Each partition's indexes are then offset
    by the row count of the preceding partitions, which requires one broadcast row per partition.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    with_ids = materialize(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    with_ids = with_ids.withColumn("_range", F.shiftright("_id", _ROW_INDEX_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = materialize(
        with_ids.groupBy("_range").count().select("_range", offset.alias("_start"))
    )
    row_index = F.col("_start") + F.col("_id").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return with_ids.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_index.alias(output_col)
    )
