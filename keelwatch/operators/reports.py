"""Filter, clean, deduplicate and score annual reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import finite_or_null, finite_or_zero
from keelwatch.functions.ratios import FEATURES, feature_columns
from keelwatch.functions.scoring import WEIGHTS, z_score
from keelwatch.schemas import AMOUNTS, COMPANY_YEAR


def has_report_key() -> Column:
    """Return a predicate that is true when both ticker and year are non-null."""
    return F.col("ticker").isNotNull() & F.col("year").isNotNull()


def with_finite_amounts(reports: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null."""
    return reports.withColumns(
        {c: finite_or_null(c) for c in reports.columns if c in AMOUNTS}
    )


def with_filled_amounts(reports: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite amounts with 0."""
    return reports.withColumns(
        {c: finite_or_zero(c) for c in reports.columns if c in AMOUNTS}
    )


def with_ratios(reports: DataFrame) -> DataFrame:
    """Fill null and non-finite amounts with 0 and add the six financial ratios."""
    return with_filled_amounts(reports).withColumns(feature_columns())


def with_sector(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each ticker's sector, or null if the ticker is not in ``companies``.

    Deduplicate ``rows`` by company and year first. This removes ticker skew, so the join does
    not need to broadcast the company table, which grows with the data.
    """
    return rows.join(companies.select("ticker", "sector"), "ticker", "left")


def latest(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``; ``aggregates`` override or add columns.

    Uses an aggregation instead of a window so that hot keys are partially aggregated in each
    task before the shuffle. Rows with the same key and ``order`` value must be exact duplicates.
    """
    agg_exprs = {
        name: F.max_by(name, order) for name in rows.columns if name not in keys
    } | aggregates
    return rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def current_reports(
    reports: DataFrame, sequence_col: str, **aggregates: Column
) -> DataFrame:
    """Return the latest report by ``sequence_col`` for each non-null ticker and year."""
    return latest(
        reports.filter(has_report_key()), COMPANY_YEAR, sequence_col, **aggregates
    )


def most_recent_reports(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Return the latest report version for each company's most recent year."""
    return latest(
        reports.filter(has_report_key()), ["ticker"], F.struct("year", sequence_col)
    )


def scores(
    reports: DataFrame, *keep_cols: str, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Return ``keep_cols``, ticker, year and ``z_score`` for each report with a valid key."""
    valid_reports = reports.filter(has_report_key())
    return valid_reports.select(
        *keep_cols, *COMPANY_YEAR, z_score(weights).alias("z_score")
    )


def current_scores(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Return each current report's score. Scoring runs first to avoid shuffling the amounts."""
    return latest(scores(reports, sequence_col), COMPANY_YEAR, sequence_col)


def current_ratios(reports: DataFrame, sequence_col: str) -> DataFrame:
    """Return the six financial ratios for each current report."""
    ratios = with_ratios(reports).select(sequence_col, *COMPANY_YEAR, *FEATURES)
    return current_reports(ratios, sequence_col).drop(sequence_col)


def unpivot_ratios(ratios: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the six ratios into ``ratio`` and ``ratio_value``, dropping undefined values."""
    ratio_structs = [
        F.struct(F.lit(name).alias("ratio"), F.col(name).alias("ratio_value"))
        for name in FEATURES
    ]
    return ratios.select(*id_cols, F.inline(F.array(*ratio_structs))).dropna(
        subset="ratio_value"
    )


def current_with_next_year(
    reports: DataFrame, sequence_col: str, lead_cols: Sequence[str]
) -> DataFrame:
    """Return current reports with ``next_<name>`` columns from the current report for year + 1.

    Each report is exploded into its own year and the previous year, so a single aggregation both
    deduplicates and pairs the reports. ``next_<name>`` is null if the next year is missing.
    """
    value_cols = [name for name in reports.columns if name not in COMPANY_YEAR]
    exploded = reports.filter(has_report_key()).withColumn(
        "_ahead", F.explode(F.lit([0, 1]))
    )
    current_seq, next_seq = (
        F.when(F.col("_ahead") == offset, F.col(sequence_col)) for offset in (0, 1)
    )
    return (
        exploded.groupBy(
            "ticker", (F.col("year").cast("bigint") - F.col("_ahead")).alias("year")
        )
        .agg(
            *(F.max_by(name, current_seq).alias(name) for name in value_cols),
            *(F.max_by(name, next_seq).alias(f"next_{name}") for name in lead_cols),
        )
        .filter(F.col(sequence_col).isNotNull())
        .withColumn("year", F.col("year").try_cast("int"))
    )
