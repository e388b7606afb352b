"""Ingest messages: quarantine invalid ones and incrementally update tables of current reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.limits import max_broadcast_bytes
from keelwatch.operators.lookup import join_lookup, pruning_filter, estimate_size_bytes
from keelwatch.operators.reports import (
    current_reports,
    has_report_key,
    latest,
    with_finite_amounts,
)
from keelwatch.schemas import AMOUNTS, COMPANY_YEAR, REPORT_FIELDS, report_schema
from keelwatch.session import cached, materialize
from keelwatch.sources.messages import (
    accepted,
    decode,
    parse_iso_date,
    quarantined,
    validate_messages,
)
from keelwatch.sources.numbered import SEED_BATCH_ID, BatchPartitionedTable
from keelwatch.sources.tables import overwrite_table

log = logging.getLogger(__name__)

_BEFORE_ANY_MESSAGE = -(2**63)
_RANGE_BITS = 18

# Year comes first so the write partitioned by year can reuse the deduplication sort.
_YEAR_AND_COMPANY = ("year", "ticker")


@dataclass(frozen=True)
class RoutedMessages:
    """The stored accepted and quarantine tables, with their row counts."""

    accepted: DataFrame
    quarantine: DataFrame
    accepted_count: int
    quarantined_count: int


def route_messages(messages: DataFrame, destination: str) -> RoutedMessages:
    """Write valid reports to ``destination/accepted`` and the rest to ``destination/quarantine``."""
    with cached(validate_messages(messages)) as validated_df:
        accepted_df = overwrite_table(accepted(validated_df), f"{destination}/accepted")
        quarantined_df = overwrite_table(
            quarantined(validated_df), f"{destination}/quarantine"
        )
    counts = accepted_df.count(), quarantined_df.count()
    log.info("%d messages accepted, %d quarantined", *counts)
    return RoutedMessages(accepted_df, quarantined_df, *counts)


class _CurrentReportsTable:
    """A year-partitioned table with one row per company and year, and exactly-once ingestion.

    An update writes new versions of only the affected partitions, and is visible only once it is
    complete. Messages may arrive out of order or be replayed: processed offsets are stored, along
    with a count and a checksum per offset range. Individual offsets are compared only where those
    summaries differ, and only new messages are decoded.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._reports = BatchPartitionedTable(
            spark, f"{path}/reports", schema, partition_by=["year"]
        )
        self._offsets = BatchPartitionedTable(
            spark, f"{path}/offsets", "msg_offset bigint"
        )
        self._ranges = BatchPartitionedTable(
            spark, f"{path}/ranges", "range bigint, messages bigint, checksum bigint"
        )

    def _take_in(
        self,
        messages: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame, bool], DataFrame],
    ) -> None:
        """Merge new reports with the matching existing rows using ``merge_fn`` and write the result.

        The third argument to ``merge_fn`` flags a bulk update. In that case it receives all rows
        of the affected year partitions, and must return the unmatched ones unchanged.
        """
        batch_ids = self._reports.numbers()
        committed_ids = [
            batch_id for batch_id in batch_ids if batch_id != SEED_BATCH_ID
        ]
        new_messages = (
            self._unseen(messages, committed_ids) if committed_ids else messages
        )
        if new_messages is None:
            return
        # Offsets written by an interrupted update keep their batch ID and are never read.
        batch_id = max(self._offsets.numbers(), default=-1) + 1
        with cached(
            decode(new_messages).select("msg_offset", *REPORT_FIELDS)
        ) as decoded_df:
            self._offsets.write(batch_id, decoded_df)
            self._ranges.write(batch_id, _summarize_offset_ranges(decoded_df))
            updates_df, existing_df = (
                decoded_df.filter(has_report_key()),
                self._reports.read_last_by_partition(),
            )
            if batch_ids:
                existing_df = existing_df.filter(pruning_filter(updates_df, "year"))
            is_bulk = not batch_ids or self._is_bulk(updates_df)
            if is_bulk:
                self._reports.write(
                    batch_id, merge_fn(updates_df, existing_df, is_bulk)
                )
                return
            update_keys = updates_df.select(
                *COMPANY_YEAR, F.lit(True).alias("concerned")
            ).distinct()
            existing_df = join_lookup(
                existing_df, update_keys, COMPANY_YEAR, "left", skewed=False
            )
            changed_df = merge_fn(
                updates_df, existing_df.filter("concerned").drop("concerned"), is_bulk
            )
            unchanged_df = existing_df.filter("concerned IS NULL").drop("concerned")
            self._reports.write(batch_id, unchanged_df.unionByName(changed_df))

    def _is_bulk(self, updates_df: DataFrame) -> bool:
        """Return whether the update is larger than both the broadcast limit and the stored table.

        Keeping unchanged rows out of the shuffle requires a second table scan and a lookup of all
        new keys. That is only worthwhile when the update is small relative to the unchanged rows.
        """
        size_bytes = updates_df.agg(estimate_size_bytes(updates_df)).first()[0]
        exceeds_broadcast_limit = size_bytes > max_broadcast_bytes(
            updates_df.sparkSession
        )
        return exceeds_broadcast_limit and size_bytes > self._reports.current_bytes()

    def _unseen(
        self, messages: DataFrame, committed_ids: list[int]
    ) -> DataFrame | None:
        """Return unprocessed messages, or None if there are none. Older payloads are never read."""
        agg_exprs = F.sum("messages").alias("messages"), F.bit_xor("checksum").alias(
            "checksum"
        )
        seen_ranges = self._ranges.read(committed_ids).groupBy("range").agg(*agg_exprs)
        changed_ranges = _summarize_offset_ranges(messages).join(
            seen_ranges, seen_ranges.columns, "left_anti"
        )
        min_range, max_range = changed_ranges.agg(
            F.min("range"), F.max("range")
        ).first()
        if min_range is None:
            return None
        in_range = _offsets_between(
            min_range << _RANGE_BITS, ((max_range + 1) << _RANGE_BITS) - 1
        )
        input_offsets = messages.select("msg_offset")
        seen_offsets = self._offsets.read(committed_ids)
        new_offsets = input_offsets.filter(in_range).join(
            seen_offsets.filter(in_range), "msg_offset", "left_anti"
        )
        new_offsets = materialize(new_offsets)
        min_offset, max_offset = new_offsets.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset is None:
            return None
        candidates_df = messages.filter(_offsets_between(min_offset, max_offset))
        return join_lookup(
            candidates_df, new_offsets, ["msg_offset"], "left_semi", skewed=False
        )


class CompactedLedger(_CurrentReportsTable):
    """The latest report per company and year, compacted from an append-only message log."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "ticker string, year int, msg_offset bigint, messages bigint, "
            f"report_date string, {report_schema(AMOUNTS)}"
        )
        super().__init__(spark, path, schema)

    def fold(self, messages: DataFrame) -> None:
        """Compact unprocessed messages into the table."""

        def merge_reports(
            updates_df: DataFrame, existing_df: DataFrame, _is_bulk: bool
        ) -> DataFrame:
            versions = updates_df.withColumn("messages", F.lit(1)).unionByName(
                existing_df
            )
            return latest(
                versions, _YEAR_AND_COMPANY, "msg_offset", messages=F.sum("messages")
            )

        self._take_in(messages, merge_reports)

    def read(self) -> DataFrame:
        """Return the current reports, with a ``messages`` count per company and year."""
        return self._reports.read_last_by_partition()


class ReportArchive(_CurrentReportsTable):
    """The stored archive, updated by upserting new and corrected reports from a topic."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "ticker string, year int, report_id bigint, msg_offset bigint, "
            f"report_date date, {report_schema(AMOUNTS)}"
        )
        super().__init__(spark, path, schema)

    def load(self, archive: DataFrame) -> None:
        """Seed the table with the archive's current reports, unless it is already initialized."""
        if not self._reports.numbers():
            self._reports.write(
                SEED_BATCH_ID,
                with_finite_amounts(current_reports(archive, "report_id")),
            )

    def merge(self, messages: DataFrame) -> None:
        """Upsert the latest message per company and year, replacing the entire stored report."""

        def keep_latest(versions: DataFrame, offset_col: str) -> DataFrame:
            order_by = F.coalesce(offset_col, F.lit(_BEFORE_ANY_MESSAGE))
            return latest(
                versions, _YEAR_AND_COMPANY, order_by, report_id=F.max("report_id")
            )

        def merge_reports(
            updates_df: DataFrame, existing_df: DataFrame, is_bulk: bool
        ) -> DataFrame:
            parsed_df = updates_df.withColumn(
                "report_date", parse_iso_date("report_date")
            )
            versions = existing_df.unionByName(parsed_df, allowMissingColumns=True)
            if not is_bulk:
                return keep_latest(versions, "msg_offset")
            # Use a struct: aggregating column by column would carry a copy of the offset per amount.
            report_struct = F.struct("msg_offset", "report_date", *AMOUNTS).alias(
                "report"
            )
            id_cols = (*COMPANY_YEAR, "report_id")
            current_df = keep_latest(
                versions.select(*id_cols, report_struct), "report.msg_offset"
            )
            return current_df.select(*id_cols, "report.*")

        self._take_in(messages, merge_reports)

    def read(self) -> DataFrame:
        """Return the current reports with their merge ``action``: kept, inserted or updated."""
        action = (
            F.when(F.col("msg_offset").isNull(), "kept")
            .when(F.col("report_id").isNull(), "inserted")
            .otherwise("updated")
        )
        current_df = self._reports.read_last_by_partition()
        return current_df.select(
            *COMPANY_YEAR, action.alias("action"), "report_date", *AMOUNTS
        )


def _summarize_offset_ranges(messages: DataFrame) -> DataFrame:
    return messages.groupBy(F.shiftright("msg_offset", _RANGE_BITS).alias("range")).agg(
        F.count("*").alias("messages"),
        F.bit_xor(F.xxhash64("msg_offset")).alias("checksum"),
    )


def _offsets_between(min_offset: int, max_offset: int) -> Column:
    return F.col("msg_offset").between(min_offset, max_offset)
