"""Live leaderboards, published as a full snapshot after every micro-batch.

Spark cannot rank over a stream, and keeping each year's companies in one state row would not
scale. Instead every batch incrementally updates the previous leaderboard and exact moments per
year, so its cost scales with the batch size rather than the length of the history.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch.functions.moments import MOMENTS_SCHEMA, is_huge_score
from keelwatch.functions.scoring import z_score
from keelwatch.operators.benchmarks import (
    BY_YEAR,
    group_moments,
    merge_moments,
    with_statistics,
)
from keelwatch.operators.lookup import pruning_filter
from keelwatch.operators.ranking import (
    LEADERBOARD_COLUMNS,
    LEADERBOARD_SCHEMA,
    LEADERBOARD_SIZE,
    sort_leaderboard,
    leaderboard,
)
from keelwatch.operators.reports import current_scores, latest
from keelwatch.schemas import COMPANY_YEAR, TOPIC_SCORE_SCHEMA
from keelwatch.session import materialize
from keelwatch.sources.messages import (
    QUARANTINE_SCHEMA,
    QUARANTINE_DETAIL_COLUMNS,
    accepted,
    quarantined,
    validate_messages,
)
from keelwatch.sources.numbered import SEED_BATCH_ID
from keelwatch.streaming.job import BatchwiseJob
from keelwatch.streaming.state import COMPACT_EVERY, CompanyYearState, with_bucket

_SCORE_COLUMNS = ("msg_offset", "ticker", "year", "z_score")
_BUCKET_KEYS = ("year", "bucket")


class LiveBoard(BatchwiseJob):
    """Ranks the top reports per year over all messages, including duplicates and corrections.

    There are no retractions, so a report that drops off the leaderboard need not be kept in state.
    Writes ``board`` and ``quarantine`` under the destination.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        top: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, destination, progress)
        self.top = top
        self.board = self.output_snapshots(
            "board", f"{LEADERBOARD_SCHEMA}, msg_offset bigint"
        )
        self.quarantine = self.output_log("quarantine", QUARANTINE_SCHEMA)
        self._market = self.state_snapshots("market", f"year int, {MOMENTS_SCHEMA}")

    def signature(self) -> str:
        return f"{super().signature()}-top{self.top}"

    def parse(self, messages: DataFrame) -> DataFrame:
        scored = validate_messages(messages).withColumn("z_score", z_score())
        return scored.select(*_SCORE_COLUMNS, *QUARANTINE_DETAIL_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_id, quarantined(batch_df))
        self._refresh(accepted(batch_df), batch_id)

    def result(self) -> DataFrame:
        return sort_leaderboard(self.board.read_last()).select(*LEADERBOARD_COLUMNS)

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        moments = group_moments(batch_df).unionByName(
            self._market.read_before(batch_id)
        )
        yearly_moments = self._market.write(batch_id, merge_moments(moments, BY_YEAR))
        leaders = self.board.read_before(batch_id).select(*_SCORE_COLUMNS)
        self._publish(batch_id, batch_df.unionByName(leaders), yearly_moments)

    def _publish(
        self, batch_id: int, candidates: DataFrame, yearly_moments: DataFrame
    ) -> None:
        ranked = leaderboard(candidates, self.top, with_statistics(yearly_moments))
        self.board.write(batch_id, sort_leaderboard(ranked))


class CorrectedBoard(LiveBoard):
    """Ranks the top reports per year, using only the latest message per company and year.

    If ``archive`` is given, it seeds an initial leaderboard before any message is read, and any
    message supersedes the archived report for its company and year.

    Each year's companies are bucketed, with a top N and moments per bucket. A correction retracts
    the old score from the moments and adds the new one. A bucket is rescanned only when a top-N
    score drops, since another company may move up, or when a score cannot be retracted exactly.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        top: int = LEADERBOARD_SIZE,
        archive: DataFrame | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, destination, progress, top)
        self.archive = archive
        self._scores = CompanyYearState(
            spark, f"{self.progress}/scores", TOPIC_SCORE_SCHEMA, compact_every
        )
        self._leaders = self.state_snapshots(
            "leaders", f"{TOPIC_SCORE_SCHEMA}, bucket bigint"
        )
        self._market = self.state_snapshots(
            "market", f"year int, bucket bigint, {MOMENTS_SCHEMA}"
        )

    def prepare(self) -> None:
        has_started = self.quarantine.has(0) or self.board.has(SEED_BATCH_ID)
        if self.archive is not None and not has_started:
            archived = self._scores.seed(current_scores(self.archive, "report_id"))
            self._hand_on(
                SEED_BATCH_ID, archived, group_moments(archived, _BUCKET_KEYS)
            )

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(with_bucket(self._changes(batch_df, batch_id)))
        upserts = changes.select(*_SCORE_COLUMNS, "bucket")
        retractions = changes.select(*_BUCKET_KEYS, F.col("held_z").alias("z_score"))
        self._scores.update(batch_id, upserts)

        leaders = self._leaders.read_before(batch_id)
        candidates = upserts.unionByName(
            leaders.join(changes, list(COMPANY_YEAR), "left_anti")
        )
        moments = (
            group_moments(upserts, _BUCKET_KEYS)
            .unionByName(group_moments(retractions, _BUCKET_KEYS, sign=-1))
            .unionByName(self._market.read_before(batch_id))
        )

        stale_buckets = _buckets_to_rebuild(changes, leaders)
        if not stale_buckets.isEmpty():
            is_stale = pruning_filter(stale_buckets, "bucket")
            rescanned = self._scores.after(batch_id, is_stale)
            candidates = candidates.filter(~is_stale).unionByName(rescanned)
            moments = moments.filter(~is_stale).unionByName(
                group_moments(rescanned, _BUCKET_KEYS)
            )
        self._hand_on(batch_id, candidates, moments)

    def _hand_on(
        self, batch_id: int, candidates: DataFrame, moments: DataFrame
    ) -> None:
        """Save each bucket's top N and moments, and publish the resulting leaderboard."""
        rank = F.rank().over(
            Window.partitionBy("bucket").orderBy(F.desc_nulls_last("z_score"))
        )
        top_scores = candidates.withColumn("rank", rank).filter(
            F.col("rank") <= self.top
        )
        leaders = self._leaders.write(batch_id, top_scores)
        bucket_moments = self._market.write(
            batch_id, merge_moments(moments, _BUCKET_KEYS)
        )
        self._publish(
            batch_id, leaders, merge_moments(bucket_moments.drop("bucket"), BY_YEAR)
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each key's latest row if newer than its state, with the ``held_z`` it replaces."""
        state = self._scores.before(batch_id, batch_df).withColumnsRenamed(
            {"msg_offset": "held_offset", "z_score": "held_z"}
        )
        is_newer = F.col("held_offset").isNull() | (
            F.col("msg_offset") > F.col("held_offset")
        )
        latest_scores = latest(batch_df, COMPANY_YEAR, "msg_offset")
        return latest_scores.join(state, list(COMPANY_YEAR), "left").filter(is_newer)


def _buckets_to_rebuild(changes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return buckets where a top-N score dropped or an old score cannot be retracted exactly."""
    old_score = F.col("held_z")
    new_score = F.col("z_score")
    lowered = changes.filter(
        old_score.isNotNull() & (new_score.isNull() | (new_score < old_score))
    )
    lowered_leaders = lowered.join(leaders, list(COMPANY_YEAR), "left_semi")
    return lowered_leaders.unionByName(changes.filter(is_huge_score(old_score))).select(
        "bucket"
    )
