"""Merge the partitions of an unkeyed topic into a single arrival order.

Offsets only order records within a partition, and timestamps can be out of order. Each record's
``arrived_at`` is therefore the running maximum timestamp of its partition, and records are sorted
by that, then by partition and offset. This preserves per-partition order and places a later
correction after the original report, whichever partition it is in.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.numbering import with_row_index
from keelwatch.operators.reports import has_report_key
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize
from keelwatch.sources.messages import decode
from keelwatch.sources.numbered import BatchPartitionedTable
from keelwatch.sources.topics import MESSAGE_SCHEMA

_POSITION_SCHEMA = "partition int, offset bigint, arrived_at timestamp_ntz"
_BLOCK_BITS = 16


def merge_partitions(records: DataFrame, destination: str) -> DataFrame:
    """Append new records to the topic ``destination/messages`` and return all of its messages.

    ``records`` has ``partition``, ``offset``, ``timestamp``, ``value`` and optionally ``origin``.
    Messages retain the first two and get a contiguous ``msg_offset`` starting at 1. Later runs are
    incremental: records past each partition's last merged offset follow all existing messages.
    """
    spark = records.sparkSession
    messages_table = BatchPartitionedTable(
        spark, f"{destination}/messages", f"{MESSAGE_SCHEMA}, {_POSITION_SCHEMA}"
    )
    progress_table = BatchPartitionedTable(
        spark, f"{destination}/progress", f"{_POSITION_SCHEMA}, msg_offset bigint"
    )

    def checkpoint_offsets(batch_id: int) -> DataFrame:
        """Persist and return each partition's high-water mark as of a batch, computed once."""
        previous = progress_table.read_before(batch_id)
        combined = previous.union(
            messages_table.read([batch_id]).select(*previous.columns)
        )
        max_exprs = (F.max(name).alias(name) for name in previous.columns[1:])
        return progress_table.write(
            batch_id, combined.groupBy("partition").agg(*max_exprs)
        )

    batch_id = len(messages_table.numbers())
    checkpoint = (
        checkpoint_offsets(batch_id - 1) if batch_id else progress_table.read([])
    )
    last_offsets = checkpoint.select("partition", "offset", "arrived_at").toDF(
        "partition", "done", "held_time"
    )
    new_records = join_lookup(records, last_offsets, ["partition"], "left").filter(
        "done IS NULL OR offset > done"
    )
    new_records = materialize(new_records)
    if not batch_id or not new_records.isEmpty():
        ordered = with_row_index(
            _with_arrival_time(new_records), ["arrived_at", "partition", "offset"]
        )
        start_offset = 1 + (checkpoint.agg(F.max("msg_offset")).first()[0] or 0)
        columns = {
            "msg_offset": F.col("position") + start_offset,
            "sent_at": F.col("timestamp"),
        }
        messages_table.write(batch_id, ordered.withColumns(columns))
    return messages_table.read_all()


def build_arrival_log(messages: DataFrame) -> DataFrame:
    """Return each merged message's source position, flagging the latest per company and year."""
    arrivals = decode(messages, COMPANY_YEAR).select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        "arrived_at",
        F.col("msg_offset").alias("arrival_no"),
        *COMPANY_YEAR,
    )
    arrivals = materialize(arrivals)
    grouped = arrivals.filter(has_report_key()).groupBy(*COMPANY_YEAR)
    joined = join_lookup(
        arrivals, grouped.agg(F.max("arrival_no").alias("last")), COMPANY_YEAR, "left"
    )
    return joined.withColumn("is_current", F.expr("arrival_no <=> last")).drop("last")


def _with_arrival_time(records: DataFrame) -> DataFrame:
    """Add ``arrived_at``, the running maximum timestamp of each topic partition.

    It is computed in blocks of offsets so that no task has to sort a whole partition.
    """
    block_keys = ["partition", "block"]
    records = records.withColumn("block", F.shiftright("offset", _BLOCK_BITS))
    block_window = Window.partitionBy("partition").orderBy("block")
    preceding_max = F.max("latest").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = records.groupBy(*block_keys).agg(F.max("timestamp").alias("latest"))
    records = join_lookup(
        records,
        blocks.select(*block_keys, preceding_max.alias("carried")),
        block_keys,
        skewed=False,
    )
    running_max = F.max("timestamp").over(
        Window.partitionBy(*block_keys).orderBy("offset")
    )
    return records.withColumn(
        "arrived_at", F.greatest(running_max, "carried", "held_time")
    )
