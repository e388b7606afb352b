"""Financial ratio queries: values, outliers, correlations and drift."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import ratios
from keelwatch.functions.ratios import FEATURES, interest_coverage
from keelwatch.operators.reports import current_ratios, with_ratios
from keelwatch.plans import inputs
from keelwatch.schemas import COMPANY_YEAR, TRAINING_AMOUNTS


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity, profitability, debt and interest coverage ratios per archived report."""
    return with_ratios(inputs.archive(spark, data_dir)).select(
        "report_id",
        *COMPANY_YEAR,
        *FEATURES,
        interest_coverage().alias("interest_coverage")
    )


def ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratios in current reports more than two standard deviations from the yearly mean."""
    return ratios.find_ratio_outliers(inputs.archive(spark, data_dir), "report_id")


def ratio_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the six ratios and the label.

    Feature importance is split across correlated ratios.
    """
    return ratios.compute_correlations(
        inputs.archive_examples(spark, data_dir), [*FEATURES, "label"]
    )


def ratio_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ratio's drift between the archive (the training data) and the topic."""
    incoming = inputs.topic_reports(spark, data_dir, [*COMPANY_YEAR, *TRAINING_AMOUNTS])
    archived = current_ratios(inputs.archive(spark, data_dir), "report_id")
    return ratios.compute_ratio_drift(
        archived.select(*FEATURES), current_ratios(incoming, "msg_offset")
    )
