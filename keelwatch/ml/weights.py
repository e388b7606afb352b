"""Learn weights for the five Z-Score ratios from observed price gains."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.ratios import gain_label
from keelwatch.functions.scoring import WEIGHTS, score_ratios
from keelwatch.operators.labelling import with_next_year_return
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize
from keelwatch.sources.tables import create_literal_df

REG_PARAM = 0.00005

_RATIOS = tuple(WEIGHTS)
_SCHEMA = (
    "examples bigint, positives bigint, intercept double, "
    "w1 double, w2 double, w3 double, w4 double, w5 double, objective double"
)


def build_weight_examples(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Return ``x1`` to ``x5`` and ``label`` for each current report, dropping incomplete rows."""
    ratios_df = reports.withColumns(score_ratios())
    priced_df = ratios_df.select(sequence_col, *COMPANY_YEAR, *_RATIOS, "close_price")
    returns_df = with_next_year_return(priced_df, sequence_col)
    return returns_df.select(
        *_RATIOS, gain_label("yearly_return").alias("label")
    ).dropna()


def refit_weights(examples: DataFrame, l2_penalty: float = REG_PARAM) -> DataFrame:
    """Fit a logistic regression of ``label`` on unscaled ``x1`` to ``x5``, returned as one row.

    Minimises ``objective``: the mean log loss plus ``l2_penalty`` times the sum of the squared
    weights. If either class is missing, no minimum exists and the model columns are null.
    """
    examples = materialize(examples)
    row_count, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    fit_result = [None] * (len(_RATIOS) + 2)
    if 0 < positives < row_count:
        # MLlib halves the L2 penalty and, by default, applies it to the standardised weights.
        estimator = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-10, maxIter=500
        )
        assembler = VectorAssembler(inputCols=list(_RATIOS), outputCol="features")
        model = estimator.fit(assembler.transform(examples))
        weights = model.coefficients.toArray().tolist()
        loss = _mean_log_loss(examples, model.intercept, weights)
        fit_result = [
            model.intercept,
            *weights,
            loss + l2_penalty * sum(w * w for w in weights),
        ]
    return create_literal_df(
        examples.sparkSession, [(row_count, positives, *fit_result)], _SCHEMA
    )


def _mean_log_loss(
    examples: DataFrame, intercept: float, weights: list[float]
) -> float:
    margin = sum((F.col(x) * w for x, w in zip(_RATIOS, weights)), F.lit(intercept))
    softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    return examples.agg(F.avg(softplus - F.col("label") * margin)).first()[0]
