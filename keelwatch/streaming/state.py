"""State keyed by company and year, for jobs that compare a report with its previous version.

Spark's keyed state would pass all of a batch's messages for one key to a single Python call.
Storing state in a table lets jobs use joins and blocked windows, which distribute a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_lookup, pruning_filter
from keelwatch.operators.reports import latest
from keelwatch.operators.sequences import compute_block_shifts, with_adjacent_row
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize
from keelwatch.sources.numbered import SEED_BATCH_ID, BatchPartitionedTable

COMPACT_EVERY = 50
BUCKETS_PER_YEAR = 64


def with_bucket(df: DataFrame) -> DataFrame:
    """Add a ``bucket`` column by hashing the ticker into one of the year's buckets."""
    ticker_bucket = F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS_PER_YEAR))
    return df.withColumn(
        "bucket", F.col("year").cast("bigint") * BUCKETS_PER_YEAR + ticker_bucket
    )


class CompanyYearState:
    """State stored as a base snapshot, sorted by bucket and ticker, plus per-batch changes.

    Each batch writes only its own changes, which are compacted into a new snapshot every
    ``compact_every`` batches. The previous snapshot is retained to allow replaying that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int = COMPACT_EVERY,
    ):
        state_schema = f"{schema}, bucket bigint, as_of bigint"
        self._bases = BatchPartitionedTable(
            spark, f"{path}/bases", state_schema, keep=2
        )
        self._changes = BatchPartitionedTable(
            spark, f"{path}/changes", state_schema, keep=compact_every + 1
        )
        self._compact_every = compact_every

    def seed(self, df: DataFrame) -> DataFrame:
        """Write the initial state and return the stored rows, including their buckets."""
        return self._write_base(
            SEED_BATCH_ID, _with_state_metadata(df, SEED_BATCH_ID)
        ).drop("as_of")

    def update(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch's rows, one per company and year. Must be called for every batch."""
        self._changes.write(
            batch_id, _with_state_metadata(df, batch_id).sortWithinPartitions("bucket")
        )
        if batch_id - self._base_number(batch_id) >= self._compact_every:
            self._write_base(batch_id, self._versions(batch_id))

    def before(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Return the state before a batch for the company-year keys in ``batch_df``.

        Filters are pushed down to the scan, so Parquet skips the row groups of other years and
        buckets.
        """
        versions = self._versions(batch_id - 1)
        if batch_id or self._bases.has(SEED_BATCH_ID):
            keys_df = with_bucket(batch_df.select(*COMPANY_YEAR)).distinct()
            for col_name in ("year", "bucket"):
                versions = versions.filter(pruning_filter(keys_df, col_name))
            versions = join_lookup(
                versions, keys_df, keys_df.columns, "left_semi", skewed=False
            )
        return _get_latest_versions(versions).drop("as_of", "bucket")

    def with_previous(
        self, batch_id: int, batch_df: DataFrame, value_cols: Sequence[str]
    ) -> DataFrame:
        """Union ``batch_df`` with its state rows and add the ``previous`` message's values."""
        state_df = self.before(batch_id, batch_df)
        shifts = compute_block_shifts(batch_df, "msg_offset")
        return with_adjacent_row(
            batch_df.unionByName(
                materialize(state_df) if shifts else state_df, allowMissingColumns=True
            ),
            "previous",
            value_cols,
            keys=COMPANY_YEAR,
            order=["msg_offset"],
            shifts=shifts,
            backwards=True,
        )

    def after(self, batch_id: int, bucket_filter: Column) -> DataFrame:
        """Return the state after a batch for the buckets matching ``bucket_filter``."""
        return _get_latest_versions(
            self._versions(batch_id).filter(bucket_filter)
        ).drop("as_of")

    def _base_number(self, batch_id: int) -> int:
        return max(
            (n for n in self._bases.numbers() if n <= batch_id), default=SEED_BATCH_ID
        )

    def _versions(self, batch_id: int) -> DataFrame:
        base_id = self._base_number(batch_id)
        return self._bases.read([base_id]).union(
            self._changes.read(range(base_id + 1, batch_id + 1))
        )

    def _write_base(self, batch_id: int, versions: DataFrame) -> DataFrame:
        latest_df = _get_latest_versions(
            versions.repartitionByRange("bucket", "ticker")
        )
        return self._bases.write(
            batch_id, latest_df.sortWithinPartitions("bucket", "ticker")
        )


def _with_state_metadata(df: DataFrame, batch_id: int) -> DataFrame:
    return with_bucket(df).withColumn("as_of", F.lit(batch_id))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest(versions, ["bucket", *COMPANY_YEAR], "as_of")
