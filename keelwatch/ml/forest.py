"""Random forest classifier that predicts a price gain from the six financial ratios."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.functions.numeric import stddev_or_null
from keelwatch.functions.ratios import FEATURES
from keelwatch.functions.splits import SEED
from keelwatch.session import cached, run_in_parallel
from keelwatch.sources import files
from keelwatch.sources.tables import create_literal_df

log = logging.getLogger(__name__)

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 8

# Declare both classes so each gets a probability, even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and the seed used for reproducibility."""

    trees: int = 50
    max_depth: int = 5
    seed: int = SEED


DEFAULT_FOREST = ForestSettings()


def fit_forest(
    train_df: DataFrame,
    id_cols: Sequence[str],
    settings: ForestSettings = DEFAULT_FOREST,
    scaler_df: DataFrame | None = None,
    row_count: int | None = None,
) -> PipelineModel:
    """Fit a single pipeline of assembler, scaler and random forest. See ``fit_forests``."""
    return fit_forests(train_df, id_cols, [settings], scaler_df, row_count)[0]


def fit_forests(
    train_df: DataFrame,
    id_cols: Sequence[str],
    param_grid: Sequence[ForestSettings],
    scaler_df: DataFrame | None = None,
    row_count: int | None = None,
) -> list[PipelineModel]:
    """Fit one model per ``param_grid`` entry, sharing one cached copy of the training data.

    MLlib samples by row position within a partition. Partitioning and sort order therefore depend
    only on the unique key ``id_cols`` and the row count, so the same data gives the same model on
    any cluster. The scaler is fitted on ``scaler_df`` if provided, otherwise on ``train_df``.
    Unless ``row_count`` is provided, ``train_df`` is read twice, so materialize it first.
    """
    spark = train_df.sparkSession
    row_count = train_df.count() if row_count is None else row_count
    if not row_count:
        log.warning(
            "no training examples: the model gives every report a probability of 0.5"
        )
        return [_build_fallback_model(spark)] * len(param_grid)

    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    partitioned_df = train_df.repartition(
        num_partitions, *id_cols
    ).sortWithinPartitions(*id_cols)
    with cached(_assemble_features(partitioned_df)) as features_df:
        scaler = _build_scaler().fit(
            features_df if scaler_df is None else _assemble_features(scaler_df)
        )
        scaled_df = scaler.transform(features_df)
        forests = run_in_parallel(
            spark,
            lambda settings: _build_classifier(settings).fit(scaled_df),
            param_grid,
        )
    return [PipelineModel([_build_assembler(), scaler, forest]) for forest in forests]


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``class_probabilities``, the ``probability`` of a gain, and the ``prediction``.

    Rows with a null or NaN feature are dropped. Also supports streaming DataFrames.
    """
    probabilities = vector_to_array("_probabilities")
    return model.transform(df.dropna(subset=FEATURES)).select(
        *df.columns,
        (probabilities[1] > 0.5).cast("double").alias("prediction"),
        probabilities[1].alias("probability"),
        probabilities.alias("class_probabilities"),
    )


def scale_features(examples: DataFrame) -> DataFrame:
    """Divide each feature by its sample standard deviation, matching the model's scaler.

    Features with a zero or undefined standard deviation are set to 0.
    ``examples`` is read twice, so materialize it first.
    """
    stddevs = examples.agg(
        *(stddev_or_null(name).alias(name) for name in FEATURES)
    ).first()
    return examples.withColumns(
        {
            name: F.col(name) / stddevs[name] if stddevs[name] else F.lit(0.0)
            for name in FEATURES
        }
    )


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's importance (its share of the Gini impurity reduction) and rank."""
    scores = model.stages[-1].featureImportances.toArray().tolist()
    rows = [
        (name, score, 1 + sum(other > score for other in scores))
        for name, score in zip(FEATURES, scores)
    ]
    ranked_rows = sorted(rows, key=lambda row: row[-1])
    return create_literal_df(
        spark, ranked_rows, "feature string, importance double, rank int"
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model and its scaler, replacing any existing model only once the write completes."""
    with files.revealed(spark, path) as staging_path:
        model.save(staging_path)
        files.touch(spark, f"{staging_path}/_SUCCESS")


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker written by ``save_model``."""
    return files.exists(spark, f"{path}/_SUCCESS")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model written by ``save_model``."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"no complete model at {path}")
    return PipelineModel.load(path)


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="_ratios")


def _build_scaler() -> StandardScaler:
    return StandardScaler(
        inputCol="_ratios", outputCol="features", withMean=False, withStd=True
    )


def _build_classifier(settings: ForestSettings) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        probabilityCol="_probabilities",
        predictionCol="_vote",
    )


def _assemble_features(examples: DataFrame) -> DataFrame:
    label = F.col("label").alias("label", metadata=_BINARY_LABEL_METADATA)
    return _build_assembler().transform(examples).select("_ratios", label)


def _build_fallback_model(spark: SparkSession) -> PipelineModel:
    """Build a forest with no splits and a constant 0.5 probability. MLlib cannot fit empty data."""
    schema = ", ".join(f"{name} double" for name in (*FEATURES, "label"))
    zeros = [0.0] * len(FEATURES)
    features_df = _assemble_features(
        create_literal_df(spark, [(*zeros, 0.0), (*zeros, 1.0)], schema)
    )
    scaler = _build_scaler().fit(features_df)
    forest = (
        _build_classifier(ForestSettings(trees=1))
        .setBootstrap(False)
        .fit(scaler.transform(features_df))
    )
    return PipelineModel([_build_assembler(), scaler, forest])
