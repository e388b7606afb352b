"""Build training examples from reports: six ratio features and a forward price gain label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.numeric import positive_or_null
from keelwatch.functions.ratios import (
    FEATURES,
    GAIN_THRESHOLD,
    feature_columns,
    gain_label,
    has_zero_divisor,
    price_return,
)
from keelwatch.operators.reports import (
    current_with_next_year,
    has_report_key,
    with_filled_amounts,
)
from keelwatch.operators.sequences import with_adjacent_row
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize

OUTCOME_COLUMNS = ("next_year_price", "yearly_return", "label")


def with_next_report_price(reports: DataFrame, sequence: str) -> DataFrame:
    """Fill missing amounts and add the price of the ticker's next report as ``next_year_price``.

    Reports are ordered by year, then ``sequence``, so the next one may be a duplicate for the
    same year or be several years later. Reads ``reports`` more than once.
    """
    paired_df = with_adjacent_row(
        with_filled_amounts(reports),
        "_next",
        values=["close_price"],
        keys=["ticker"],
        order=["year", sequence],
    )
    return paired_df.withColumn("next_year_price", F.col("_next.close_price")).drop(
        "_next"
    )


def with_next_year_return(reports: DataFrame, sequence: str) -> DataFrame:
    """Return current reports with the ``yearly_return`` to the next calendar year's report.

    The return is null unless both prices are finite and positive.
    """
    priced_df = reports.withColumn("close_price", positive_or_null("close_price"))
    paired_df = current_with_next_year(priced_df, sequence, ["close_price"])
    return paired_df.withColumn(
        "yearly_return", price_return("close_price", "next_close_price")
    )


def build_labelled_examples(
    priced_df: DataFrame, threshold: float = GAIN_THRESHOLD
) -> DataFrame:
    """Add features, return and label, dropping rows missing the date, a feature or the return."""
    derived_cols = {
        **feature_columns(),
        "yearly_return": price_return("close_price", "next_year_price"),
    }
    return (
        priced_df.withColumns(derived_cols)
        .dropna(subset=["report_date", *FEATURES, "yearly_return"])
        .withColumn("label", gain_label("yearly_return", threshold))
    )


def label_by_next_report(
    reports: DataFrame, sequence: str, threshold: float = GAIN_THRESHOLD
) -> DataFrame:
    """Label all reports with a valid key, including duplicates, using the next report's price."""
    priced_df = with_next_report_price(reports.filter(has_report_key()), sequence)
    return build_labelled_examples(priced_df, threshold)


def label_by_next_year(
    reports: DataFrame, sequence: str, threshold: float = GAIN_THRESHOLD
) -> DataFrame:
    """Label only current reports, using the next calendar year's price."""
    paired_df = current_with_next_year(
        with_filled_amounts(reports), sequence, ["close_price"]
    )
    priced_df = paired_df.withColumnRenamed("next_close_price", "next_year_price")
    return build_labelled_examples(priced_df, threshold)


def label_by_next_date(
    reports: DataFrame, threshold: float = GAIN_THRESHOLD
) -> DataFrame:
    """Label assembled reports using the price on the company's next statement date.

    There is at most one such report per ticker and day, which bounds the window partition size.
    """
    next_price = F.lead("close_price").over(
        Window.partitionBy("ticker").orderBy("report_date")
    )
    priced_df = with_filled_amounts(reports).withColumn("next_year_price", next_price)
    return build_labelled_examples(priced_df, threshold)


def labelling_outcomes(
    reports: DataFrame, sequence: str, threshold: float = GAIN_THRESHOLD
) -> DataFrame:
    """Return each report's ``year`` and its ``outcome`` under ``label_by_next_report``.

    The outcome is either the label or the reason the report was excluded.
    """
    price = F.col("close_price")
    next_price = F.col("next_year_price")
    invalid_reason = (
        F.when(F.col("report_date").isNull(), "no_report_date")
        .when(has_zero_divisor(), "zero_divisor")
        .when(price == 0, "zero_price")
    )
    label = F.when(F.try_divide(next_price - price, price) > threshold, "label_1")
    outcome = F.when(next_price.isNull(), "no_next_report").otherwise(
        F.coalesce("flaw", label.otherwise("label_0"))
    )
    flagged_df = materialize(
        with_filled_amounts(reports).select(
            sequence, *COMPANY_YEAR, price, invalid_reason.alias("flaw")
        )
    )
    priced_df = with_next_report_price(flagged_df.filter(has_report_key()), sequence)
    quarantined_df = flagged_df.filter(~has_report_key()).select(
        "year", F.lit("quarantined")
    )
    return priced_df.select("year", outcome.alias("outcome")).union(quarantined_df)
