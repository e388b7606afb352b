"""Audits of the report topic. ``messages`` holds decoded messages with a ticker and a year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.scoring import health_zone, z_score
from keelwatch.operators.ranking import LEADERBOARD_SIZE, leaders
from keelwatch.operators.reports import current_scores, latest, scores
from keelwatch.schemas import AMOUNTS, COMPANY_YEAR
from keelwatch.session import materialize


def compute_field_completeness(messages: DataFrame) -> DataFrame:
    """Count nulls, zeros and affected companies per year and amount field.

    The amount columns are unpivoted after the yearly aggregation, which avoids exploding each
    message into twelve rows.
    """
    company_counts = messages.groupBy(*COMPANY_YEAR).agg(
        F.count("*").alias("messages"),
        *(F.count_if(F.col(name).isNull()).alias(f"null_{name}") for name in AMOUNTS),
        *(F.count_if(F.col(name) == 0).alias(f"zero_{name}") for name in AMOUNTS),
    )
    field_metrics = F.array(*map(_completeness_metrics, AMOUNTS)).alias("fields")
    return (
        company_counts.groupBy("year")
        .agg(field_metrics)
        .select("year", F.inline("fields"))
    )


def reconcile_scores(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Return company-years that are missing from the archive or topic, or whose scores differ."""
    archive_scores = current_scores(archive, "report_id").withColumnRenamed(
        "z_score", "archive_z"
    )
    topic_scores = current_scores(messages, "msg_offset").withColumnRenamed(
        "z_score", "topic_z"
    )
    status = (
        F.when(F.col("msg_offset").isNull(), "archive_only")
        .when(F.col("report_id").isNull(), "topic_only")
        .when(~F.col("archive_z").eqNullSafe(F.col("topic_z")), "score_differs")
    )
    return (
        archive_scores.join(topic_scores, list(COMPANY_YEAR), "full")
        .select(*COMPANY_YEAR, status.alias("status"), "archive_z", "topic_z")
        .dropna(subset="status")
    )


def find_restatements(messages: DataFrame) -> DataFrame:
    """Return the score and zone of the first and last message for each restated report."""
    versions = messages.groupBy(*COMPANY_YEAR, *AMOUNTS).agg(
        F.count("*").alias("copies"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return (
        versions.withColumn("z_score", z_score())
        .groupBy(*COMPANY_YEAR)
        .agg(
            F.sum("copies").alias("messages"),
            F.count("*").alias("versions"),
            F.min_by("z_score", "first_offset").alias("first_z"),
            F.max_by("z_score", "last_offset").alias("last_z"),
        )
        .filter(F.col("versions") > 1)
        .withColumns(
            {"first_zone": health_zone("first_z"), "last_zone": health_zone("last_z")}
        )
    )


def build_leaderboard_history(
    messages: DataFrame, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build month-end snapshots of the yearly leaderboards for every month with messages.

    A score is valid from its month until a later message supersedes it. Among scores with the same
    validity interval, only the top-ranked ones can reach a leaderboard, so the rest are pruned
    before exploding to one row per month.
    """
    with_month = messages.withColumn(
        "month", F.trunc(F.col("sent_at").cast("date"), "month")
    )
    scored = scores(with_month, "msg_offset", "month")
    monthly_scores = materialize(latest(scored, [*COMPANY_YEAR, "month"], "msg_offset"))

    month_window = Window.partitionBy(*COMPANY_YEAR).orderBy("month")
    score_intervals = (
        monthly_scores.withColumn(
            "highest_offset", F.max("msg_offset").over(month_window)
        )
        .filter(F.col("msg_offset") == F.col("highest_offset"))
        .select(
            *COMPANY_YEAR,
            "z_score",
            "month",
            F.lead("month").over(month_window).alias("until"),
        )
        .dropna(subset="z_score")
    )
    candidates = leaders(
        materialize(score_intervals), ["year", "month", "until"], top_n
    ).drop("rank")

    as_of = F.col("as_of")
    valid_until = F.col("until")
    snapshot_months = monthly_scores.agg(F.collect_set("month")).scalar()
    snapshot_scores = candidates.withColumn("as_of", F.explode(snapshot_months)).filter(
        (as_of >= F.col("month")) & (valid_until.isNull() | (as_of < valid_until))
    )
    return leaders(materialize(snapshot_scores), ["as_of", "year"], top_n).select(
        F.date_format(as_of, "yyyy-MM").alias("as_of_month"),
        "year",
        "rank",
        "ticker",
        "z_score",
    )


def _completeness_metrics(amount: str) -> Column:
    null_count = F.col(f"null_{amount}")
    zero_count = F.col(f"zero_{amount}")
    return F.struct(
        F.lit(amount).alias("field"),
        F.sum("messages").alias("messages"),
        F.sum(null_count).alias("null_values"),
        F.sum(zero_count).alias("zero_values"),
        F.count_if(null_count + zero_count > 0).alias("companies_affected"),
    )
