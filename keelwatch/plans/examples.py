"""Queries that label, audit, split and scale training examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.ratios import FEATURES
from keelwatch.functions.splits import company_year_bucket, random_split, stable_split
from keelwatch.jobs.training import count_by_split, write_split, write_training_set
from keelwatch.ml.forest import scale_features
from keelwatch.operators import labelling
from keelwatch.plans import inputs
from keelwatch.schemas import COMPANY_YEAR, TRAINING_AMOUNTS
from keelwatch.session import materialize, new_scratch_dir
from keelwatch.sources.messages import decode

_EXAMPLE_KEY = ("report_id", *COMPANY_YEAR, "label")


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table: each message's ratios, labelled by a subsequent return above 5%."""
    return write_training_set(
        inputs.topic(data_dir).read(spark), new_scratch_dir(spark)
    )


def consecutive_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict training set: current reports only, labelled by the next calendar year."""
    reports = inputs.archive(spark, data_dir).select(*inputs.LABELLING_COLUMNS)
    return labelling.label_by_next_year(reports, "report_id").select(
        *COMPANY_YEAR, *FEATURES, "close_price", *labelling.OUTCOME_COLUMNS
    )


def training_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by year and labelling outcome (assigned label or drop reason)."""
    fields = [*COMPANY_YEAR, "report_date", *TRAINING_AMOUNTS]
    decoded = decode(inputs.topic(data_dir).read(spark), fields)
    outcomes = labelling.labelling_outcomes(decoded, "msg_offset")
    return outcomes.groupBy("year", "outcome").agg(F.count("*").alias("messages"))


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each archive example to the training set with 80% probability."""
    split_df = inputs.archive_examples(spark, data_dir).select(
        *_EXAMPLE_KEY, random_split("report_id").alias("is_train")
    )
    return write_split(split_df, new_scratch_dir(spark))


def stable_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split archive examples 80/20 using a deterministic hash of company and year."""
    split_df = inputs.archive_examples(spark, data_dir).select(
        *_EXAMPLE_KEY,
        company_year_bucket().alias("bucket"),
        stable_split().alias("is_train")
    )
    return write_split(split_df, new_scratch_dir(spark))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples and positive labels in the train and test sets of the stable split."""
    examples = inputs.archive_examples(spark, data_dir)
    return count_by_split(examples.withColumn("is_train", stable_split()))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive examples with each ratio scaled to unit standard deviation."""
    return scale_features(materialize(inputs.archive_examples(spark, data_dir)))
