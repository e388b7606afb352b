"""Base classes for streaming jobs: startup, recovery and exactly-once batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelwatch.session import cached, spread
from keelwatch.sources import files
from keelwatch.sources.numbered import BatchPartitionedTable
from keelwatch.sources.tables import create_literal_df
from keelwatch.sources.topics import EARLIEST, LATEST, Topic

# A replayed batch needs the previous snapshot. Published snapshots are retained longer for readers.
_STATE_SNAPSHOTS = 3
_PUBLISHED_SNAPSHOTS = 100

# Increment whenever the state format changes, so that older state is rejected rather than misread.
_LAYOUT = 2


class StreamJob(ABC):
    """A streaming job that reads a topic and writes tables under ``destination``.

    ``progress`` holds Spark's checkpoint and the job's state. A job restarted with the same two
    directories resumes without losing or duplicating messages: a batch reads only what earlier
    batches stored and writes only partitions with its own batch ID, so a replay fills in the
    missing partitions.
    """

    needs_offset_order = False
    compares_companies = False

    def __init__(
        self, spark: SparkSession, destination: str, progress: str | None = None
    ):
        self.spark = spark
        self.destination = destination
        self.progress = progress or f"{destination}/progress"

    def start(
        self, topic: Topic, start_at: str = EARLIEST, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or else as ``availableNow``."""
        if start_at not in (EARLIEST, LATEST):
            raise ValueError(
                f"start_at must be {EARLIEST!r} or {LATEST!r}, not {start_at!r}"
            )
        if self.compares_companies and topic.keyed:
            raise ValueError(
                f"{self.signature()} needs one order of all messages: merge the topic"
            )
        self._claim_destination()
        self.prepare()
        checkpoint = f"{self.progress}/checkpoint"
        source = topic.in_offset_order() if self.needs_offset_order else topic
        writer = source.stream(
            self.spark, start_at, checkpoint
        ).writeStream.foreachBatch(
            lambda micro_batch, epoch_id: self.handle(micro_batch, epoch_id, topic)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def catch_up(self, topic: Topic, start_at: str = EARLIEST) -> DataFrame:
        """Process all available messages, stop, and return the ``result``."""
        self.start(topic, start_at).awaitTermination()
        return self.result()

    def signature(self) -> str:
        """Return an identifier for the job type and the settings that its state depends on."""
        return type(self).__name__

    def prepare(self) -> None:
        """Persist anything required before the first message is read. Runs on every start."""

    @abstractmethod
    def handle(self, micro_batch: DataFrame, epoch_id: int, topic: Topic) -> None:
        """Process the micro-batch from one trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. Safe to call while the stream is running."""

    def output_log(self, name: str, schema: str) -> BatchPartitionedTable:
        """Return an append-only output table."""
        return BatchPartitionedTable(self.spark, f"{self.destination}/{name}", schema)

    def output_snapshots(self, name: str, schema: str) -> BatchPartitionedTable:
        """Return an output table to which every batch writes a full snapshot."""
        path = f"{self.destination}/{name}"
        return BatchPartitionedTable(
            self.spark, path, schema, keep=_PUBLISHED_SNAPSHOTS
        )

    def state_snapshots(self, name: str, schema: str) -> BatchPartitionedTable:
        """Return a small snapshot table that carries state between batches."""
        return BatchPartitionedTable(
            self.spark, f"{self.progress}/{name}", schema, keep=_STATE_SNAPSHOTS
        )

    def _claim_destination(self) -> None:
        """Write an ownership marker. Reject another job's state or output to avoid reusing it."""
        marker = f"{self.progress}/_STARTED-{self.signature()}-layout{_LAYOUT}"
        if files.exists(self.spark, marker):
            return
        if files.glob_paths(self.spark, f"{self.progress}/_STARTED-*"):
            raise ValueError(
                f"{self.progress} was not started by this version of {self.signature()}"
            )
        if files.glob_paths(self.spark, f"{self.destination}/*/batch=*"):
            raise ValueError(
                f"{self.destination} holds output that was not written with {self.progress}"
            )
        files.touch(self.spark, marker)


class RowwiseJob(StreamJob):
    """A stateless job in which each output row depends on a single message."""

    table: str
    schema: str

    @abstractmethod
    def transform(self, messages: DataFrame) -> DataFrame:
        """Transform a batch of messages into output rows."""

    def handle(self, micro_batch: DataFrame, epoch_id: int, topic: Topic) -> None:
        output_df = self.transform(spread(micro_batch, "msg_offset"))
        self.output_log(self.table, self.schema).write(epoch_id, output_df)

    def result(self) -> DataFrame:
        return self.output_log(self.table, self.schema).read_all()


class BatchwiseJob(StreamJob):
    """A job that runs batch operators on every micro-batch."""

    @abstractmethod
    def parse(self, messages: DataFrame) -> DataFrame:
        """Extract the columns the job needs. Computed once per micro-batch and cached."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch of parsed messages."""

    def handle(self, micro_batch: DataFrame, epoch_id: int, topic: Topic) -> None:
        with cached(self.parse(spread(micro_batch, "msg_offset"))) as parsed:
            if not self.needs_offset_order or topic.keyed:
                self.process(parsed, epoch_id)
                return
            plans = self.state_snapshots(
                "batches", "batch_id bigint, last_offset bigint"
            )
            offset, is_pending = F.col("msg_offset"), F.lit(True)
            for batch_id, end_offset in _plan_batches(
                plans, epoch_id, micro_batch, parsed, topic
            ):
                # Skip finished batches on replay, since their snapshots may have expired.
                finished_marker = f"{plans.folder(epoch_id)}/_FINISHED-{batch_id}"
                if not files.exists(self.spark, finished_marker):
                    self.process(
                        parsed.filter(is_pending & (offset <= end_offset)), batch_id
                    )
                    files.touch(self.spark, finished_marker)
                is_pending = offset > end_offset


def _plan_batches(
    plans: BatchPartitionedTable,
    epoch_id: int,
    micro_batch: DataFrame,
    parsed: DataFrame,
    topic: Topic,
) -> list[tuple[int, int | None]]:
    """Split a micro-batch into (batch ID, end offset) pairs. A replay reuses the stored plan.

    Late messages at or below the last processed offset fail the stream to avoid incorrect alerts.
    """
    if plans.has(epoch_id):
        return sorted(plans.read([epoch_id]).collect())
    last_id, last_offset = (
        max(plans.read_before(epoch_id).collect()) if epoch_id else (-1, None)
    )
    min_offset, max_offset = parsed.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    if min_offset is None:
        ends = [last_offset]
    elif last_offset is not None and min_offset <= last_offset:
        raise ValueError(
            f"messages at or below offset {last_offset} have come after it was done; "
            "to take them into account, start the job anew with another destination"
        )
    else:
        ends = sorted(
            {
                max_offset,
                *(
                    n
                    for n in topic.batch_ends(micro_batch)
                    if min_offset <= n < max_offset
                ),
            }
        )
    plan = list(enumerate(ends, start=last_id + 1))
    plans.write(epoch_id, create_literal_df(plans.spark, plan, plans.schema))
    return plan
