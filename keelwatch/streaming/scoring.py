"""Streaming jobs that score each report independently as it arrives."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.ratios import feature_columns
from keelwatch.functions.scoring import health_zone
from keelwatch.ml.forest import has_model, load_model, predict, save_model
from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.operators.reports import has_report_key, scores, with_filled_amounts
from keelwatch.schemas import COMPANY_YEAR, SCORING_FIELDS, TRAINING_AMOUNTS
from keelwatch.sources.messages import decode
from keelwatch.streaming.job import RowwiseJob


class LiveScores(RowwiseJob):
    """Appends each report's Z-Score and health zone to ``scores``."""

    table = "scores"
    schema = (
        "msg_offset bigint, ticker string, year int, z_score double, health_zone string"
    )

    def transform(self, messages: DataFrame) -> DataFrame:
        scored = scores(decode(messages, SCORING_FIELDS), "msg_offset")
        return scored.withColumn("health_zone", health_zone())


class LivePredictions(RowwiseJob):
    """Appends the random forest prediction for each report to ``predictions``.

    ``model`` is a factory called only on the first start. Its result is saved under ``progress``,
    so a restart reuses the same model even if a newer one exists.
    """

    table = "predictions"
    schema = "msg_offset bigint, ticker string, year int, prediction double, probability double"

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        progress: str | None = None,
        *,
        model: Callable[[], PipelineModel],
    ):
        super().__init__(spark, destination, progress)
        self._provide_model = model
        self._model_path = f"{self.progress}/model"

    def prepare(self) -> None:
        if not has_model(self.spark, self._model_path):
            save_model(self.spark, self._provide_model(), self._model_path)
        self._model = load_model(self.spark, self._model_path)

    def transform(self, messages: DataFrame) -> DataFrame:
        reports = decode(messages, [*COMPANY_YEAR, *TRAINING_AMOUNTS]).filter(
            has_report_key()
        )
        features = with_pushdown_barrier(
            with_filled_amounts(reports), **feature_columns()
        )
        predictions = predict(self._model, features)
        return predictions.select(
            "msg_offset", *COMPANY_YEAR, "prediction", "probability"
        )
