"""Evaluate the random forest on held-out data."""

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keelwatch.functions.splits import md5_bucket, stable_split
from keelwatch.ml.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    fit_forests,
    predict,
)
from keelwatch.operators.sequences import with_prefix_sums_by_score
from keelwatch.session import run_in_parallel, materialize
from keelwatch.sources.tables import create_literal_df

DEPTHS = (3, 5, 8)
FOLDS = 3
TEST_YEARS = 5


def evaluate(predictions: DataFrame) -> Row:
    """Compute ``test_rows``, ``positives``, ``accuracy`` and the ``majority_share`` baseline."""
    positive_rate = F.avg("label")
    return predictions.agg(
        F.count("*").alias("test_rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(positive_rate, 1 - positive_rate).alias("majority_share"),
    ).first()


def predict_holdout(
    examples: DataFrame,
    id_cols: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit a forest on the deterministic training split and return predictions for the test set."""
    split_df = materialize(examples.withColumn("is_train", stable_split()))
    model = fit_forest(split_df.filter("is_train"), id_cols, settings)
    return predict(model, split_df.filter("not is_train").drop("is_train"))


def calibration(predictions: DataFrame) -> DataFrame:
    """Compute the observed positive rate per predicted probability bin of width 0.1."""
    bin_start = F.least(F.floor(F.col("probability") * 10), F.lit(9)) / 10
    return predictions.groupBy(bin_start.alias("from_probability")).agg(
        F.count("*").alias("examples"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("gain_share"),
    )


def compute_auc(examples: DataFrame, predictor_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of each predictor.

    AUC is the probability that a positive outranks a negative, with ties counted as half. It is
    computed exactly from label counts per distinct value, without pairing or sorting examples.
    Missing values are dropped separately for each predictor.
    """
    label_counts = (
        examples.unpivot("label", list(predictor_cols), "predictor", "value")
        .dropna(subset="value")
        .groupBy("predictor", "value")
        .agg(F.sum("label").alias("gains"), F.sum(1 - F.col("label")).alias("others"))
    )
    positives = F.sum("gains")
    negatives = F.sum("others")
    u_statistic = F.sum(F.col("gains") * (F.col("others_before") + F.col("others") / 2))
    return (
        with_prefix_sums_by_score(
            materialize(label_counts), ["others"], ["predictor"], "value"
        )
        .groupBy("predictor")
        .agg(
            (positives + negatives).cast("bigint").alias("examples"),
            positives.cast("bigint").alias("positives"),
            F.try_divide(u_statistic, positives * negatives).alias("auc"),
        )
    )


def confusion_counts(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count examples, predicted gains and correct predictions per group and true label."""
    return predictions.groupBy(*group_cols, "label").agg(
        F.count("*").alias("examples"),
        F.count_if(F.col("prediction") == 1).alias("predicted_gain"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    )


def cross_validate_depths(
    examples: DataFrame,
    id_cols: Sequence[str],
    depths: Sequence[int] = DEPTHS,
    num_folds: int = FOLDS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return the accuracy per tree depth and fold, with the best depth marked as ``chosen``.

    Folds are grouped by ticker to prevent leakage: a company's years are correlated, so splitting
    them across train and test would favor deeper forests. Materialize ``examples`` first.
    """
    spark = examples.sparkSession
    total_rows = examples.count()
    fold_col = md5_bucket("ticker", num_folds)
    param_grid = [replace(settings, max_depth=depth) for depth in depths]

    def evaluate_fold(fold: int) -> list[tuple]:
        test_df = examples.filter(fold_col == fold)
        test_rows = test_df.count()
        accuracies = [None] * len(depths)
        if 0 < test_rows < total_rows:
            models = fit_forests(examples.filter(fold_col != fold), id_cols, param_grid)
            accuracies = run_in_parallel(
                spark, lambda model: _accuracy(model, test_df), models
            )
        return [
            (d, fold, total_rows - test_rows, test_rows, a)
            for d, a in zip(depths, accuracies)
        ]

    trials = [
        trial
        for results in run_in_parallel(spark, evaluate_fold, range(num_folds))
        for trial in results
    ]
    best_depth = _best_depth([(depth, accuracy) for depth, *_, accuracy in trials])
    return create_literal_df(
        spark,
        [(*trial, trial[0] == best_depth) for trial in sorted(trials)],
        "max_depth int, fold int, train_rows bigint, test_rows bigint, accuracy double, "
        "chosen boolean",
    )


def walk_forward_validate(
    examples: DataFrame,
    id_cols: Sequence[str],
    num_test_years: int = TEST_YEARS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Evaluate accuracy on each of the latest years, training on all years before it.

    Materialize ``examples`` first.
    """
    spark, year = examples.sparkSession, F.col("year")
    latest_years = (
        examples.select(year).distinct().orderBy(year.desc()).take(num_test_years + 1)
    )

    def evaluate_year(test_year: int) -> tuple:
        train_df = examples.filter(year < test_year)
        model = fit_forest(train_df, id_cols, settings)
        metrics = evaluate(predict(model, examples.filter(year == test_year)))
        return (
            test_year,
            train_df.count(),
            metrics.test_rows,
            metrics.positives,
            metrics.accuracy,
        )

    # Skip the earliest collected year so that every test year has training data before it.
    return create_literal_df(
        spark,
        run_in_parallel(
            spark, evaluate_year, sorted(row.year for row in latest_years)[1:]
        ),
        "test_year int, train_rows bigint, test_rows bigint, positives bigint, accuracy double",
    )


def _accuracy(model: PipelineModel, test_df: DataFrame) -> float:
    return evaluate(predict(model, test_df)).accuracy


def _best_depth(accuracies: Sequence[tuple[int, float | None]]) -> int:
    """Return the depth with the best mean accuracy, or the smallest if tied or none was scored."""

    def mean_accuracy(depth: int) -> float:
        return fmean(
            [a for d, a in accuracies if d == depth and a is not None] or [0.0]
        )

    return max(sorted({depth for depth, _ in accuracies}), key=mean_accuracy)
