"""Data quality checks: completeness of fetched statements and prices, and report consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import finite_or_null
from keelwatch.functions.scoring import z_score
from keelwatch.operators import assembly
from keelwatch.operators.reports import current_reports, with_finite_amounts
from keelwatch.schemas import COMPANY_YEAR

# Minority interests are neither liabilities nor stockholders' equity, so the two sides of a
# balance sheet may differ by up to this fraction of total assets.
BALANCE_TOLERANCE = 0.1


def check_universe_coverage(
    companies: DataFrame, statement_lines: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return a status for every ticker in any input: ready for report assembly, or why not."""
    listed_tickers = companies.select("ticker", F.lit(True).alias("listed"))
    price_day_counts = prices.groupBy("ticker").agg(
        F.count_distinct("price_date").alias("price_days")
    )
    status = F.when(F.col("listed"), assembly.readiness_status()).otherwise(
        "outside_universe"
    )
    return (
        assembly.statement_coverage(assembly.pivot_statements(statement_lines))
        .join(price_day_counts, "ticker", "full")
        .join(listed_tickers, "ticker", "full")
        .select(
            "ticker",
            status.alias("status"),
            "income_dates",
            "balance_dates",
            "price_days",
        )
        .fillna(0)
    )


def count_missing_items(statement_lines: DataFrame) -> DataFrame:
    """Count reports with a missing (defaulted to 0) or non-finite value per year and line item."""
    item_metrics = [
        F.struct(
            F.lit(label).alias("line_item"),
            F.count("*").alias("reports"),
            F.count_if(F.col(name).isNull()).alias("defaulted"),
            (F.count(name) - F.count(finite_or_null(name))).alias("non_finite"),
        )
        for name, (_, label) in assembly.LINE_ITEMS.items()
    ]
    return (
        assembly.pivot_statements(statement_lines)
        .filter(F.col("has_income") & F.col("report_date").isNotNull())
        .groupBy(F.year("report_date").alias("year"))
        .agg(F.array(*item_metrics).alias("items"))
        .select("year", F.inline("items"))
    )


def find_consistency_violations(
    reports: DataFrame, sequence_col: str, tolerance: float = BALANCE_TOLERANCE
) -> DataFrame:
    """Return current reports with inconsistent amounts, one row per violated ``rule``.

    Scoring does not check consistency, so a single mistyped amount can put a company on the
    leaderboard. A missing amount does not count as a violation.
    """
    assets = F.col("total_assets")
    liabilities = F.col("total_liabilities")
    imbalance = F.abs(assets - liabilities - F.col("stockholders_equity"))
    non_negative_cols = (
        "total_assets",
        "current_assets",
        "total_liabilities",
        "market_cap",
    )
    rules = {
        "current_assets_above_total": F.col("current_assets") > assets,
        "current_liabilities_above_total": F.col("current_liabilities") > liabilities,
        "sides_do_not_balance": imbalance > F.abs(assets) * tolerance,
        "negative_total": F.least(*non_negative_cols) < 0,
    }
    violations = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )
    return current_reports(with_finite_amounts(reports), sequence_col).select(
        *COMPANY_YEAR,
        sequence_col,
        z_score().alias("z_score"),
        F.explode(violations).alias("rule")
    )
