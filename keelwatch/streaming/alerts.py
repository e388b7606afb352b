"""Alerts that compare each message with the preceding messages.

Each job evaluates a batch as if its messages had arrived one at a time, so the alerts do not
depend on batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch.functions.moments import (
    MOMENT_COLUMNS,
    MOMENTS_SCHEMA,
    is_outlier,
    moment_terms,
)
from keelwatch.functions.scoring import ANOMALY_STDDEVS, health_zone, z_score
from keelwatch.operators import sequences
from keelwatch.operators.benchmarks import (
    BY_YEAR,
    group_moments,
    merge_moments,
    with_statistics,
)
from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.ranking import LEADERBOARD_SIZE
from keelwatch.operators.reports import has_report_key, latest
from keelwatch.schemas import COMPANY_YEAR, SCORING_FIELDS, TOPIC_SCORE_SCHEMA
from keelwatch.sources.messages import decode
from keelwatch.streaming.job import BatchwiseJob
from keelwatch.streaming.state import COMPACT_EVERY, CompanyYearState


class ScoreAlertJob(BatchwiseJob):
    """Base class for jobs that process messages with a non-null score in offset order."""

    needs_offset_order = True

    def parse(self, messages: DataFrame) -> DataFrame:
        reports = decode(messages, SCORING_FIELDS).filter(has_report_key())
        scored = with_pushdown_barrier(reports, z_score=z_score()).dropna(
            subset="z_score"
        )
        return scored.select("msg_offset", *COMPANY_YEAR, "z_score")


class ArrivalAnomalies(ScoreAlertJob):
    """Appends to ``alerts`` each report that is an outlier by its year's running statistics."""

    compares_companies = True

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        num_stddevs: float = ANOMALY_STDDEVS,
    ):
        super().__init__(spark, destination, progress)
        self.deviations = num_stddevs
        self.alerts = self.output_log(
            "alerts",
            f"{TOPIC_SCORE_SCHEMA}, seen bigint, running_avg double, running_stddev double",
        )
        self._market = self.state_snapshots("market", f"year int, {MOMENTS_SCHEMA}")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_moments = self._market.read_before(batch_id)
        self.alerts.write(batch_id, self._outliers(batch_df, prior_moments))
        moments = group_moments(batch_df).unionByName(prior_moments)
        self._market.write(batch_id, merge_moments(moments, BY_YEAR))

    def result(self) -> DataFrame:
        return self.alerts.read_all()

    def _outliers(self, scored: DataFrame, prior_moments: DataFrame) -> DataFrame:
        prefix_sums = sequences.with_prefix_sums(
            scored.withColumns(moment_terms()),
            MOMENT_COLUMNS,
            BY_YEAR,
            "msg_offset",
            sequences.compute_block_shifts(scored, "msg_offset"),
        )
        state = prior_moments.withColumnsRenamed(
            {name: f"held_{name}" for name in MOMENT_COLUMNS}
        )
        totals = {
            name: F.zeroifnull(f"held_{name}") + F.col(f"{name}_before") + F.col(name)
            for name in MOMENT_COLUMNS
        }
        stats = with_statistics(
            join_lookup(prefix_sums, state, BY_YEAR, "left").withColumns(totals)
        )
        return stats.filter(is_outlier("z_score", self.deviations)).withColumnsRenamed(
            {"scored": "seen", "mean_z": "running_avg", "stddev_z": "running_stddev"}
        )


class BoardEntries(ScoreAlertJob):
    """Appends to ``entries`` each report that ranks in its year's top N on arrival."""

    compares_companies = True

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        top: int = LEADERBOARD_SIZE,
    ):
        super().__init__(spark, destination, progress)
        self.top = top
        self.entries = self.output_log(
            "entries", f"{TOPIC_SCORE_SCHEMA}, arrival_rank int, previous_best double"
        )
        self._best = self.state_snapshots("best", "year int, z_score double")

    def signature(self) -> str:
        return f"{super().signature()}-top{self.top}"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        top_scores = self._best.read_before(batch_id)
        entries = self.entries.write(batch_id, self._entries(batch_df, top_scores))

        rank = F.row_number().over(
            Window.partitionBy("year").orderBy(F.desc("z_score"))
        )
        candidates = (
            entries.select(*top_scores.columns)
            .union(top_scores)
            .withColumn("place", rank)
        )
        self._best.write(batch_id, candidates.filter(F.col("place") <= self.top))

    def result(self) -> DataFrame:
        return self.entries.read_all()

    def _entries(self, scored: DataFrame, top_scores: DataFrame) -> DataFrame:
        """Return new top-N entries. Rows below the stored top N are dropped before sorting."""

        def rank_among(scores: Column) -> Column:
            return F.size(F.filter(scores, lambda score: score > F.col("z_score"))) + 1

        state = top_scores.groupBy("year").agg(F.collect_list("z_score").alias("held"))
        stored = F.coalesce("held", F.array())
        candidates = join_lookup(scored, state, BY_YEAR, "left").filter(
            rank_among(stored) <= self.top
        )
        shifts = sequences.compute_block_shifts(candidates, "msg_offset")
        preceding = F.concat("best_before", stored)
        rank_cols = {
            "arrival_rank": rank_among(preceding),
            "previous_best": F.array_max(preceding),
        }
        return (
            sequences.with_preceding_top_n(
                candidates, "z_score", self.top, BY_YEAR, "msg_offset", shifts
            )
            .withColumns(rank_cols)
            .filter(F.col("arrival_rank") <= self.top)
        )


class ZoneChanges(ScoreAlertJob):
    """Appends to ``alerts`` each correction that changes a report's health zone."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        super().__init__(spark, destination, progress)
        self.alerts = self.output_log(
            "alerts",
            "msg_offset bigint, ticker string, year int, previous_z double, z_score double, "
            "previous_zone string, health_zone string",
        )
        self._scores = CompanyYearState(
            spark, f"{self.progress}/scores", TOPIC_SCORE_SCHEMA, compact_every
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        zone_cols = {
            "previous_z": F.col("previous.z_score"),
            "previous_zone": health_zone("previous.z_score"),
            "health_zone": health_zone(),
        }
        zone_changes = (
            self._scores.with_previous(batch_id, batch_df, ["z_score"])
            .dropna(subset="previous")
            .withColumns(zone_cols)
            .filter(F.col("previous_zone") != F.col("health_zone"))
        )
        self.alerts.write(batch_id, zone_changes)
        self._scores.update(batch_id, latest(batch_df, COMPANY_YEAR, "msg_offset"))

    def result(self) -> DataFrame:
        return self.alerts.read_all()
