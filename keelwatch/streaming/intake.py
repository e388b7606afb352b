"""Streaming jobs that ingest messages into tables, with or without deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators import sequences
from keelwatch.operators.reports import has_report_key, latest
from keelwatch.schemas import AMOUNTS, COMPANY_YEAR, REPORT_FIELDS, report_schema
from keelwatch.session import materialize
from keelwatch.sources.messages import (
    QUARANTINE_SCHEMA,
    accepted,
    decode,
    encode,
    quarantined,
    validate_messages,
)
from keelwatch.streaming.job import BatchwiseJob
from keelwatch.streaming.state import COMPACT_EVERY, CompanyYearState

_REPORT_SCHEMA = f"msg_offset bigint, sent_at timestamp_ntz, {report_schema()}"
_CHANGE_DETECTION_COLUMNS = ("report_date", *AMOUNTS)


class ReportLedger(BatchwiseJob):
    """Writes each message exactly once: decoded to ``ledger``, or as raw text to ``quarantine``.

    ``counts`` records the number of accepted and quarantined messages per batch.
    """

    def __init__(
        self, spark: SparkSession, destination: str, progress: str | None = None
    ):
        super().__init__(spark, destination, progress)
        self.ledger = self.output_log("ledger", _REPORT_SCHEMA)
        self.quarantine = self.output_log("quarantine", QUARANTINE_SCHEMA)
        self.counts = self.output_log(
            "counts", "batch_id bigint, accepted bigint, quarantined bigint"
        )

    def parse(self, messages: DataFrame) -> DataFrame:
        return validate_messages(messages)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.write(batch_id, accepted(batch_df))
        self.quarantine.write(batch_id, quarantined(batch_df))
        counts = batch_df.agg(
            F.lit(batch_id).alias("batch_id"),
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.count("reason").alias("quarantined"),
        )
        self.counts.write(batch_id, counts)

    def result(self) -> DataFrame:
        """Summarize the stored messages: one row per ledger year, and one for the quarantine."""
        ledger_df = self.ledger.read_all().select(
            F.lit("ledger"), "year", "ticker", "msg_offset"
        )
        quarantine_df = self.quarantine.read_all().select(
            F.lit("quarantine"), F.lit(None), "ticker", "msg_offset"
        )
        stored = ledger_df.union(quarantine_df).toDF(
            "destination", "year", "ticker", "msg_offset"
        )
        return stored.groupBy("destination", "year").agg(
            F.count("*").alias("messages"),
            F.count_distinct("ticker").alias("companies"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )


class ResendFilter(BatchwiseJob):
    """Emits the first message per company and year, and each that changes its date or amounts.

    ``passed`` stores them with all their fields, their ``version`` and their JSON ``value``, so
    downstream jobs can read its directory as a topic.
    """

    needs_offset_order = True

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, destination, progress)
        schema = f"{_REPORT_SCHEMA}, version bigint"
        self.passed = self.output_log("passed", f"{schema}, value string")
        self._last = CompanyYearState(
            spark, f"{self.progress}/last", schema, compact_every
        )

    def parse(self, messages: DataFrame) -> DataFrame:
        decoded = decode(messages).filter(has_report_key())
        return decoded.select("msg_offset", "sent_at", *REPORT_FIELDS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with_previous = self._last.with_previous(
            batch_id, batch_df, _CHANGE_DETECTION_COLUMNS
        )
        is_duplicate = F.col("previous").eqNullSafe(
            F.struct(*_CHANGE_DETECTION_COLUMNS)
        )
        changes = materialize(with_previous.filter(~is_duplicate).drop("previous"))
        deduped = self.passed.write(
            batch_id, _assign_versions(changes).withColumn("value", encode())
        )
        self._last.update(
            batch_id, latest(deduped.drop("value"), COMPANY_YEAR, "msg_offset")
        )

    def result(self) -> DataFrame:
        return self.passed.read_all().select("msg_offset", *COMPANY_YEAR, "version")


def _assign_versions(changes: DataFrame) -> DataFrame:
    """Assign versions to new changes, continuing from the state row, which sorts first."""
    version_counts = sequences.with_prefix_sums(
        changes.withColumn("versions", F.coalesce("version", F.lit(1))),
        ["versions"],
        COMPANY_YEAR,
        "msg_offset",
        sequences.compute_block_shifts(changes, "msg_offset"),
    )
    is_new = F.col("version").isNull()
    return version_counts.filter(is_new).withColumn(
        "version", F.col("versions_before") + 1
    )
