"""Build the training table, then train and evaluate the classifier on it."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.ratios import FEATURES, GAIN_THRESHOLD
from keelwatch.functions.splits import random_split
from keelwatch.jobs.statements import assemble_statements
from keelwatch.ml import forest
from keelwatch.ml.validation import evaluate
from keelwatch.operators import labelling
from keelwatch.operators.reports import most_recent_reports, with_ratios
from keelwatch.schemas import COMPANY_YEAR, TRAINING_AMOUNTS
from keelwatch.session import cached
from keelwatch.sources.messages import (
    QUARANTINE_DETAIL_COLUMNS,
    accepted,
    quarantined,
    validate_messages,
)
from keelwatch.sources.tables import create_literal_df, overwrite_table

log = logging.getLogger(__name__)

_REPORT_COLUMNS = (*COMPANY_YEAR, "report_date", *TRAINING_AMOUNTS)
_EXAMPLE_COLUMNS = (*_REPORT_COLUMNS, *FEATURES, *labelling.OUTCOME_COLUMNS)
_METRICS_SCHEMA = (
    "examples bigint, positives bigint, train_rows bigint, test_rows bigint, "
    "accuracy double, majority_share double"
)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted classifier and the output tables of its training run."""

    model: PipelineModel
    metrics: DataFrame
    predictions: DataFrame
    importances: DataFrame
    split: DataFrame

    def preview(self, num_rows: int = 5) -> DataFrame:
        """Return a few test examples with their label, prediction and class probabilities."""
        preview_cols = (*COMPANY_YEAR, "label", "prediction", "class_probabilities")
        return self.predictions.select(*preview_cols).limit(num_rows)


def training_table_path(destination: str) -> str:
    """Return the path of the training table under ``destination``."""
    return f"{destination}/training_set"


def write_training_set(
    messages: DataFrame,
    destination: str,
    consecutive_years: bool = False,
    threshold: float = GAIN_THRESHOLD,
) -> DataFrame:
    """Overwrite the training table with examples from ``messages`` and return the stored table.

    Each message is labelled using the company's next message. With ``consecutive_years``, only
    current reports are used and labels come only from the following year. Messages with no ticker
    or year are written to ``destination/quarantine``.
    """
    label_fn = (
        labelling.label_by_next_year
        if consecutive_years
        else labelling.label_by_next_report
    )
    with cached(
        validate_messages(messages).select(
            "msg_offset", *_REPORT_COLUMNS, *QUARANTINE_DETAIL_COLUMNS
        )
    ) as validated:
        overwrite_table(quarantined(validated), f"{destination}/quarantine")
        labelled = label_fn(accepted(validated), "msg_offset", threshold)
        examples = labelled.select("msg_offset", *_EXAMPLE_COLUMNS)
        return overwrite_table(examples, training_table_path(destination))


def write_statement_training_set(
    universe: DataFrame,
    lines: DataFrame,
    prices: DataFrame,
    destination: str,
    threshold: float = GAIN_THRESHOLD,
) -> DataFrame:
    """Overwrite the training table with examples assembled from statements and prices."""
    reports = assemble_statements(universe, lines, prices, destination)
    return write_dated_examples(reports, destination, threshold)


def write_dated_examples(
    reports: DataFrame, destination: str, threshold: float = GAIN_THRESHOLD
) -> DataFrame:
    """Overwrite the training table with examples from one report per company and statement date."""
    examples = labelling.label_by_next_date(reports, threshold).select(
        *_EXAMPLE_COLUMNS
    )
    return overwrite_table(examples, training_table_path(destination))


def count_by_split(split_df: DataFrame) -> DataFrame:
    """Count ``examples`` and ``positives`` grouped by ``is_train``, in a single pass."""
    return split_df.groupBy("is_train").agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )


def write_split(split_df: DataFrame, destination: str) -> DataFrame:
    """Write examples with their ``is_train`` flag, log the split sizes, and return the table."""
    stored_df = overwrite_table(split_df, f"{destination}/split")
    sizes = {row.is_train: row.examples for row in count_by_split(stored_df).collect()}
    log.info(
        "%d training and %d test examples", sizes.get(True, 0), sizes.get(False, 0)
    )
    return stored_df


def train_classifier(
    spark: SparkSession,
    training_table: str,
    destination: str,
    settings: forest.ForestSettings = forest.DEFAULT_FOREST,
    scale_by_all: bool = False,
) -> TrainingResult:
    """Fit and evaluate the random forest on a random 80/20 split of a training table.

    ``predictions``, ``importances`` and ``metrics`` are written under ``destination``. With
    ``scale_by_all``, feature scaling is fitted on the test rows as well as the training rows.
    """
    examples = spark.read.parquet(training_table)
    key_cols = (
        ["msg_offset"]
        if "msg_offset" in examples.columns
        else ["ticker", "report_date"]
    )
    split_df = examples.withColumn(
        "is_train", random_split(*key_cols, seed=settings.seed)
    )
    scaling_df = examples if scale_by_all else None
    count_exprs = F.count("*"), F.count_if(F.col("label") == 1), F.count_if("is_train")
    num_examples, num_positives, num_train = split_df.agg(*count_exprs).first()
    model = forest.fit_forest(
        split_df.filter("is_train"), key_cols, settings, scaling_df, num_train
    )

    scored = forest.predict(model, split_df.filter("not is_train")).drop(
        *TRAINING_AMOUNTS, "is_train"
    )
    predictions = overwrite_table(scored, f"{destination}/predictions")
    evaluation = evaluate(predictions)
    counts = (num_examples, num_positives, num_train, evaluation.test_rows)
    metrics = create_literal_df(
        spark,
        [(*counts, evaluation.accuracy, evaluation.majority_share)],
        _METRICS_SCHEMA,
    )
    return TrainingResult(
        model,
        overwrite_table(metrics, f"{destination}/metrics"),
        predictions,
        overwrite_table(forest.importances(spark, model), f"{destination}/importances"),
        split_df,
    )


def predict_most_recent(archive: DataFrame, model_path: str) -> DataFrame:
    """Score each company's latest report with the saved model, if its ratios are defined."""
    ratios = with_ratios(archive).select("report_id", *COMPANY_YEAR, *FEATURES)
    model = forest.load_model(archive.sparkSession, model_path)
    predictions = forest.predict(model, most_recent_reports(ratios, "report_id"))
    return predictions.select(
        "ticker", "report_id", "year", "prediction", "probability"
    )
