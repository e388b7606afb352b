"""Training, evaluation and inference for the price-gain classifier."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.ratios import FEATURES
from keelwatch.functions.scoring import health_zone, z_score
from keelwatch.functions.splits import stable_split
from keelwatch.jobs.training import (
    predict_most_recent,
    write_training_set,
    train_classifier,
    training_table_path,
)
from keelwatch.ml import forest, validation
from keelwatch.ml.weights import refit_weights, build_weight_examples
from keelwatch.operators import labelling
from keelwatch.plans import inputs
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize, new_scratch_dir
from keelwatch.streaming.scoring import LivePredictions

_IDENTITY = ("report_id",)


def train_price_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, fit a random forest on 80% of it, and evaluate on the rest."""
    output_dir = new_scratch_dir(spark)
    write_training_set(inputs.topic(data_dir).read(spark), output_dir)
    return train_classifier(spark, training_table_path(output_dir), output_dir).metrics


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, prediction and predicted probability for each holdout example."""
    predictions = validation.predict_holdout(
        inputs.archive_examples(spark, data_dir), _IDENTITY
    )
    return predictions.select(
        "report_id", *COMPANY_YEAR, "label", "prediction", "probability"
    )


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout set's observed positive rate in ten bins of predicted probability."""
    return validation.calibration(holdout_predictions(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six ratios by random forest feature importance."""
    train_df = materialize(
        inputs.archive_examples(spark, data_dir).filter(stable_split())
    )
    return forest.importances(spark, forest.fit_forest(train_df, _IDENTITY))


def classifier_versus_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout confusion matrix counts per health zone and true label."""
    predictions = _scored_holdout(spark, data_dir)
    return validation.confusion_counts(predictions, health_zone().alias("health_zone"))


def holdout_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest and the Z-Score as price-gain predictors by holdout ROC AUC.

    Some examples have no Z-Score, so the model is also evaluated on the scored subset alone.
    """
    probability = F.col("probability")
    score_columns = {
        "forest": probability,
        "forest_where_scored": F.when(F.col("z_score").isNotNull(), probability),
    }
    predictions = _scored_holdout(spark, data_dir).withColumns(score_columns)
    return validation.compute_auc(predictions, [*score_columns, "z_score"])


def predict_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then apply it to each company's latest, still unlabelled report."""
    model_path = new_scratch_dir(spark)
    forest.save_model(spark, _fit_on_archive(spark, data_dir), model_path)
    return predict_most_recent(inputs.archive(spark, data_dir), model_path)


def stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model fitted on the archive, and apply it to each message as it arrives."""
    job = LivePredictions(
        spark, new_scratch_dir(spark), model=lambda: _fit_on_archive(spark, data_dir)
    )
    return job.catch_up(inputs.topic(data_dir))


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy at three tree depths using 3-fold cross-validation grouped by company."""
    examples = materialize(inputs.archive_examples(spark, data_dir))
    return validation.cross_validate_depths(examples, _IDENTITY)


def walk_forward_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation: test on each recent year, training only on earlier years."""
    reports = inputs.archive(spark, data_dir).select(*inputs.LABELLING_COLUMNS)
    examples = labelling.label_by_next_year(reports, "report_id")
    return validation.walk_forward_validate(
        materialize(examples.select(*COMPANY_YEAR, *FEATURES, "label")), COMPANY_YEAR
    )


def refit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the five Z-Score weights by logistic regression on next year's price gains."""
    return refit_weights(
        build_weight_examples(inputs.archive(spark, data_dir), "report_id")
    )


def _scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions with Z-Scores, computed before nulls are filled with 0."""
    scored = inputs.archive(spark, data_dir).select(
        *inputs.LABELLING_COLUMNS, z_score().alias("z_score")
    )
    examples = labelling.label_by_next_report(scored, "report_id")
    return validation.predict_holdout(
        examples.select("report_id", *COMPANY_YEAR, *FEATURES, "label", "z_score"),
        _IDENTITY,
    )


def _fit_on_archive(spark: SparkSession, data_dir: str) -> PipelineModel:
    return forest.fit_forest(
        materialize(inputs.archive_examples(spark, data_dir)), _IDENTITY
    )
