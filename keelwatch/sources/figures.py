"""Extract scoring amounts from a filing's label/value rows, regardless of file format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.operators.reports import with_finite_amounts
from keelwatch.schemas import SCORING_AMOUNTS

FILING_KEY = ("filing_id", "ticker", "year")

# A unit note such as "(in millions)" scales every figure in the filing by this power of ten.
_UNIT_EXPONENTS = {"thousands": 3, "millions": 6}
_UNIT_NOTE = rf"(?i)\(in ({'|'.join(_UNIT_EXPONENTS)})\)"

_DIGITS = r"[0-9]++(?:\.[0-9]++)?"
_FIGURE = rf"\A(-?{_DIGITS}|\({_DIGITS}\))\z"


def label_of(amount: str) -> str:
    """Return the lowercase label that filings use for an amount field."""
    return amount.replace("_", " ")


def is_relevant_row(label: Column, row_text: Column) -> Column:
    """Check whether a row's label matches a scoring amount or its text contains a unit note."""
    return F.lower(label).isin(*map(label_of, SCORING_AMOUNTS)) | row_text.rlike(
        _UNIT_NOTE
    )


def extract_candidate_rows(filings: DataFrame, text: Column, pattern: str) -> DataFrame:
    """Return one ``row`` per pattern match in a filing's text, or one null row if none match.

    Each row includes its ``position`` and the ``exponent`` of the first unit note in the text.
    """
    text_df = filings.select(*FILING_KEY, text.alias("text"))
    matches_df = with_pushdown_barrier(
        text_df,
        exponent=_unit_exponent(F.col("text")),
        rows=F.regexp_extract_all("text", F.lit(pattern), 1),
    )
    exploded = F.posexplode_outer("rows").alias("position", "row")
    return matches_df.select(*FILING_KEY, "exponent", exploded)


def extract_first_figures(rows: DataFrame, label: Column, figure: Column) -> DataFrame:
    """Return each filing's amounts, taking each from the first row with a matching label.

    Expects the output of ``extract_candidate_rows``. A filing's rows, including duplicates, are
    aggregated map-side in the task that parses them.
    """
    labels = {name: label_of(name) for name in SCORING_AMOUNTS}
    value = F.when(
        F.col("label").isin(*labels.values()), _parse_figure(figure, F.col("exponent"))
    )
    amounts = [
        F.min_by(
            "value", F.when(F.col("label") == target_label, F.col("position"))
        ).alias(name)
        for name, target_label in labels.items()
    ]
    parsed_df = rows.withColumn("label", F.lower(label)).withColumn("value", value)
    return with_finite_amounts(parsed_df.groupBy(*FILING_KEY).agg(*amounts))


def _unit_exponent(text: Column) -> Column:
    unit = F.lower(F.regexp_extract(text, _UNIT_NOTE, 1))
    exponents = F.create_map(
        *(F.lit(part) for pair in _UNIT_EXPONENTS.items() for part in pair)
    )
    return F.zeroifnull(F.try_element_at(exponents, unit))


def _parse_figure(figure: Column, exponent: Column) -> Column:
    """Parse a figure such as ``$ (1,204.5)`` as a double; return null for ``n/a``, dashes, etc.

    The unit is applied in scientific notation, so 7,727.04 million is exactly 7727040000.
    """
    digits = F.regexp_extract(F.regexp_replace(figure, "[ ,$]", ""), _FIGURE, 1)
    signed = F.regexp_replace(digits, r"\A\((.*)\)", "-$1")
    return F.concat(signed, F.lit("E"), exponent.cast("string")).try_cast("double")
