"""Daily Z-Scores from the latest report's financials and a price-adjusted market value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.numeric import finite_or_null, positive_or_null
from keelwatch.functions.scoring import health_zone, z_score
from keelwatch.operators.assembly import deduplicate_hot_tickers, daily_closes
from keelwatch.operators.reports import current_reports
from keelwatch.schemas import SCORING_AMOUNTS

_REPORT_COLUMNS = ("year", "report_date", "close_price", *SCORING_AMOUNTS)


def compute_daily_scores(archive: DataFrame, prices: DataFrame) -> DataFrame:
    """Rescore each company's latest report as of every day with a positive closing price.

    ``market_value`` is the reported market cap scaled by the price change since the report. The
    as-of join unions reports with prices and forward-fills reports within each ticker, so each day
    matches at most one report. The same sort selects each day's latest fetch, so prices are
    shuffled only once. Hot tickers are deduplicated first so that skew cannot overload a task.
    """
    latest_reports = current_reports(
        archive.select("report_id", "ticker", *_REPORT_COLUMNS), "report_id"
    )
    report_events = latest_reports.dropna(subset="report_date").select(
        "ticker",
        F.col("report_date").alias("price_date"),
        F.struct(*_REPORT_COLUMNS).alias("report"),
    )
    # Reports have a null fetched_at, so they sort before the same day's prices, ordered by year.
    ticker_window = Window.partitionBy("ticker").orderBy(
        "price_date", "fetched_at", "report"
    )
    fill_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = deduplicate_hot_tickers(prices).unionByName(
        report_events, allowMissingColumns=True
    )
    forward_filled = events.withColumn(
        "last_report", F.last("report", ignorenulls=True).over(fill_window)
    )
    return (
        daily_closes(forward_filled, ticker_window)
        .filter((F.col("close") > 0) & F.col("last_report").isNotNull())
        .select("ticker", "price_date", "close", "last_report.*")
        .withColumn(
            "market_cap",
            finite_or_null("market_cap")
            * (F.col("close") / positive_or_null("close_price")),
        )
        .select(
            "ticker",
            "price_date",
            "year",
            "report_date",
            F.col("market_cap").alias("market_value"),
            z_score().alias("z_score"),
        )
        .withColumn("health_zone", health_zone())
    )
