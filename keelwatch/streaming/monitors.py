"""Running aggregates of the feed, published as a full snapshot after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.moments import MOMENT_COLUMNS, MOMENTS_SCHEMA
from keelwatch.functions.scoring import z_score
from keelwatch.operators.benchmarks import (
    BY_SECTOR,
    merge_moments,
    moment_sums,
    with_statistics,
)
from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.reports import has_report_key, scores, with_sector
from keelwatch.schemas import COMPANY_YEAR, SCORING_FIELDS
from keelwatch.session import spread
from keelwatch.sources.messages import decode
from keelwatch.sources.topics import Topic
from keelwatch.streaming.job import BatchwiseJob, StreamJob


class SectorBenchmarks(BatchwiseJob):
    """Publishes ``benchmarks``: running mean and standard deviation of scores per sector and year.

    Each batch is pre-aggregated by company and year before joining the companies table. A
    stream-static join would run before aggregation and send a hot ticker to a single task. The
    companies table is filtered to the batch's tickers before it is shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        *,
        companies: DataFrame,
    ):
        super().__init__(spark, destination, progress)
        self.companies = companies
        self.benchmarks = self.output_snapshots(
            "benchmarks",
            f"sector string, year int, messages bigint, {MOMENTS_SCHEMA}, "
            "avg_z double, stddev_z double",
        )

    def parse(self, messages: DataFrame) -> DataFrame:
        return scores(decode(messages, SCORING_FIELDS))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        per_company = batch_df.groupBy(*COMPANY_YEAR).agg(
            F.count("*").alias("messages"), *moment_sums()
        )
        columns = [*BY_SECTOR, "messages", *MOMENT_COLUMNS]
        tickers = batch_df.select("ticker").distinct()
        companies = join_lookup(
            self.companies, tickers, ["ticker"], "left_semi", skewed=False
        )
        batch_moments = with_sector(per_company, companies).select(*columns)
        prior_moments = self.benchmarks.read_before(batch_id).select(*columns)
        current = with_statistics(
            merge_moments(batch_moments.union(prior_moments), BY_SECTOR)
        )
        self.benchmarks.write(batch_id, current.withColumnRenamed("mean_z", "avg_z"))

    def result(self) -> DataFrame:
        current = self.benchmarks.read_last()
        return current.select(*BY_SECTOR, "messages", "scored", "avg_z", "stddev_z")


class DailyIntake(StreamJob):
    """Publishes ``intake``: daily counts of quarantined, unscored and scored messages.

    There is no watermark, so late messages always count toward the day they were sent. Each batch
    adds its counts to the previous snapshot.
    """

    def __init__(
        self, spark: SparkSession, destination: str, progress: str | None = None
    ):
        super().__init__(spark, destination, progress)
        self.intake = self.output_snapshots(
            "intake",
            "sent_date date, messages bigint, quarantined bigint, unscored bigint, scored bigint",
        )

    def handle(self, micro_batch: DataFrame, epoch_id: int, topic: Topic) -> None:
        has_score = F.col("z_score").isNotNull()
        daily_counts = (
            decode(spread(micro_batch, "msg_offset"), SCORING_FIELDS)
            .withColumn("z_score", z_score())
            .groupBy(F.col("sent_at").cast("date").alias("sent_date"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(~has_report_key()).alias("quarantined"),
                F.count_if(has_report_key() & ~has_score).alias("unscored"),
                F.count_if(has_report_key() & has_score).alias("scored"),
            )
        )
        totals = merge_moments(
            daily_counts.union(self.intake.read_before(epoch_id)), ["sent_date"]
        )
        self.intake.write(epoch_id, totals)

    def result(self) -> DataFrame:
        return self.intake.read_last()
