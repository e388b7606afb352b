"""Report message topics, backed by Kafka or by a directory of message files.

Both backends share a schema. ``msg_offset`` is unique and increases in arrival order, ``sent_at``
is the producer's timestamp in UTC, ``value`` is the payload, and ``origin`` is optional JSON
metadata that identifies the message's source row.
"""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from keelwatch.operators.lookup import join_lookup
from keelwatch.schemas import REPORT_FIELDS
from keelwatch.session import spread
from keelwatch.sources import files
from keelwatch.sources.messages import encode
from keelwatch.sources.numbered import BatchPartitionedTable
from keelwatch.sources.tables import TABLE_SCHEMAS

EARLIEST = "earliest"
LATEST = "latest"

MESSAGE_SCHEMA = f"{TABLE_SCHEMAS['report_messages']}, origin string"

# By default Spark ignores files over a week older than the newest, which would skip backfills.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "3650000d"}

_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITION_BITS = 16
_KAFKA_RECORDS_PER_TASK = 1_000_000


class Topic(Protocol):
    """A log of report messages."""

    keyed: bool
    """Whether offsets order messages only within each company and year, rather than globally."""

    def published(self, spark: SparkSession) -> DataFrame | None:
        """Return published messages, which must not be resent, or None if the topic is new."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""

    def stream(self, spark: SparkSession, start_at: str, checkpoint: str) -> DataFrame:
        """Read messages as a stream. ``start_at`` applies only when ``checkpoint`` is new."""

    def publish(self, messages: DataFrame) -> None:
        """Append rows from ``build_outgoing_messages``, blocking until all are delivered."""

    def in_batches_of(self, batch_size: int) -> "Topic":
        """Return this topic limited to ``batch_size`` files or messages per micro-batch."""

    def in_offset_order(self) -> "Topic":
        """Return this topic configured to stream the available messages in offset order."""

    def batch_ends(self, micro_batch: DataFrame) -> list[int]:
        """Return inclusive end offsets that split an ordered micro-batch to fit the batch size."""


def build_outgoing_messages(
    reports: DataFrame,
    position: Column | str,
    origin_cols: Sequence[str],
    text: str | None = None,
) -> DataFrame:
    """Build one message per report from the ``text`` column, or else from its report fields.

    ``position`` is a unique sequence number, so that a later version of a report becomes a later
    message. ``origin_cols`` names the columns that identify the source row.
    """
    fields = [name for name in REPORT_FIELDS if name in reports.columns]
    return reports.select(
        position,
        F.concat_ws("|", "ticker", F.col("year").cast("string")),
        F.to_json(F.struct(*origin_cols)),
        text or encode(fields),
    ).toDF("position", "key", "origin", "value")


def with_origin_columns(messages: DataFrame, schema: str) -> DataFrame:
    """Parse each message's ``origin`` JSON and add its fields as columns."""
    return messages.select("*", F.inline(F.array(F.from_json("origin", schema))))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Supports one publisher at a time.

    ``max_files_per_batch`` splits a backlog across several micro-batches, oldest files first.
    Offsets may interleave across files, so jobs that require offset order read all new files in
    one micro-batch and split it into the equivalent number of offset ranges.
    """

    path: str
    max_files_per_batch: int | None = None

    keyed = False

    def published(self, spark: SparkSession) -> DataFrame | None:
        return self._scan(spark) if files.exists(spark, self.path) else None

    def read(self, spark: SparkSession) -> DataFrame:
        return spread(self._scan(spark), "msg_offset")

    def stream(self, spark: SparkSession, start_at: str, checkpoint: str) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        messages = reader.options(**_UNLIMITED_FILE_AGE_OPTIONS).parquet(
            self._as_stream_path(spark)
        )
        messages = messages.withColumn("file", F.col("_metadata.file_path"))

        skipped = BatchPartitionedTable(
            spark, f"{checkpoint}/skipped", "last_offset bigint"
        )
        if start_at == LATEST and not files.exists(spark, f"{checkpoint}/offsets"):
            skipped.write(
                0, self._scan(spark).agg(F.max("msg_offset").alias("last_offset"))
            )
        last_skipped_offset = skipped.read([0]).first()[0] if skipped.has(0) else None
        if last_skipped_offset is None:
            return messages
        return messages.filter(F.col("msg_offset") > last_skipped_offset)

    def publish(self, messages: DataFrame) -> None:
        """Write a segment to a hidden staging path, then expose it to readers atomically."""
        segment = messages.select(
            (F.col("position") + self._offset_shift(messages)).alias("msg_offset"),
            _to_utc_timestamp_ntz(F.current_timestamp()).alias("sent_at"),
            "value",
            "origin",
        )
        path = f"{self.path}/segment={uuid.uuid4().hex}"
        with files.revealed(messages.sparkSession, path) as staging_path:
            segment.write.parquet(staging_path)

    def in_batches_of(self, batch_size: int) -> Topic:
        return replace(self, max_files_per_batch=batch_size)

    def in_offset_order(self) -> Topic:
        return replace(self, max_files_per_batch=None)

    def batch_ends(self, micro_batch: DataFrame) -> list[int]:
        if not self.max_files_per_batch:
            return []
        num_batches = math.ceil(
            micro_batch.select("file").distinct().count() / self.max_files_per_batch
        )
        if num_batches < 2:
            return []
        quantiles = [n / num_batches for n in range(1, num_batches)]
        return micro_batch.agg(F.percentile_approx("msg_offset", quantiles)).first()[0]

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _offset_shift(self, messages: DataFrame) -> int:
        """Return the amount to add to each position so new offsets follow the existing ones."""
        spark = messages.sparkSession
        if not files.exists(spark, self.path):
            return 0
        max_offset = self._scan(spark).agg(F.max("msg_offset")).first()[0]
        if max_offset is None:
            return 0
        return max_offset + 1 - (messages.agg(F.min("position")).first()[0] or 0)

    def _as_stream_path(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, since Spark streams only directories and globs."""
        parent, sep, name = self.path.rpartition("/")
        return (
            f"{parent}{sep}{{{name}}}" if files.is_file(spark, self.path) else self.path
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it.

    Offsets are not comparable across partitions, so a multi-partition topic can be read only if
    it is declared ``keyed`` by company and year, the key that ``publish`` uses. Otherwise the
    read fails: pass its ``records`` to ``merge_partitions`` first.

    Publishing preserves the order of a report's versions unless ``ordered`` is False.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    keyed: bool = False
    ordered: bool = True

    def published(self, spark: SparkSession) -> DataFrame | None:
        return replace(self, keyed=True).read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(self._load(spark, spark.read, EARLIEST), self.keyed)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all messages, unordered, with their ``partition``, ``offset`` and ``timestamp``."""
        return _parse_kafka_records(self._load(spark, spark.read, EARLIEST))

    def stream(self, spark: SparkSession, start_at: str, checkpoint: str) -> DataFrame:
        return from_kafka_records(
            self._load(spark, spark.readStream, start_at), self.keyed
        )

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages, self.ordered).write.format("kafka").options(
            **options
        ).save()

    def in_batches_of(self, batch_size: int) -> Topic:
        return replace(
            self, options={**self.options, "maxOffsetsPerTrigger": str(batch_size)}
        )

    def in_offset_order(self) -> Topic:
        return self

    def batch_ends(self, micro_batch: DataFrame) -> list[int]:
        return []

    def source_options(self, start_at: str) -> dict[str, str]:
        """Return the connector options for reading this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start_at,
            "includeHeaders": "true",
            "maxRecordsPerPartition": str(_KAFKA_RECORDS_PER_TASK),
            **self.options,
        }

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        start_at: str,
    ) -> DataFrame:
        """Load the topic in offset ranges, so that a skewed partition is read by many tasks."""
        parallelism = spark.sparkContext.defaultParallelism
        options = {"minPartitions": str(parallelism), **self.source_options(start_at)}
        return reader.format("kafka").options(**options).load()


def open_topic(location: str) -> Topic:
    """The topic at ``kafka://host:port/name?option=value``, or else in the folder ``location``."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    address, _, query_string = location.removeprefix(_KAFKA_SCHEME).partition("?")
    servers, _, name = address.partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/name, got {address!r}")
    options = dict(parse_qsl(query_string))
    flag_names = options.keys() & {"keyed", "ordered"}
    flags = {flag: options.pop(flag).lower() == "true" for flag in flag_names}
    return KafkaTopic(servers, name, options, **flags)


def from_kafka_records(records: DataFrame, keyed: bool = False) -> DataFrame:
    """Convert Kafka records to messages. Multiple partitions fail the job unless ``keyed``."""
    if keyed:
        offset = F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")
    else:
        error_msg = "the topic has several partitions: merge them first, or declare it keyed=true"
        offset = F.when(F.col("partition") == 0, F.col("offset")).otherwise(
            F.raise_error(error_msg)
        )
    messages = _parse_kafka_records(records).select(
        offset, "timestamp", "value", "origin"
    )
    return messages.toDF("msg_offset", "sent_at", "value", "origin")


def to_kafka_records(messages: DataFrame, ordered: bool = True) -> DataFrame:
    """Convert rows from ``build_outgoing_messages`` to the Kafka sink schema.

    Kafka preserves per-key order only within one producer, so a key with distinct versions is
    sent by one task. Keys with only exact duplicates need no ordering and are salted to avoid skew.
    """
    if ordered:
        value_hash = F.xxhash64("value")
        all_duplicates = (F.count("*") > 1) & (F.min(value_hash) == F.max(value_hash))
        duplicate_keys = (
            messages.groupBy("key").agg(all_duplicates.alias("copied")).filter("copied")
        )
        salt = F.when(F.col("copied"), F.col("position"))
        messages = join_lookup(messages, duplicate_keys, ["key"], "left").repartition(
            "key", salt
        )
        messages = messages.sortWithinPartitions("position")
    origin = F.struct(
        F.lit("origin").alias("key"), F.col("origin").cast("binary").alias("value")
    )
    return messages.select("key", "value", F.array(origin).alias("headers"))


def _parse_kafka_records(records: DataFrame) -> DataFrame:
    origin_headers = F.filter("headers", lambda header: header["key"] == "origin")
    return records.select(
        "partition",
        "offset",
        _to_utc_timestamp_ntz(F.col("timestamp")).alias("timestamp"),
        F.col("value").cast("string"),
        F.get(origin_headers, 0)["value"].cast("string").alias("origin"),
    )


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
