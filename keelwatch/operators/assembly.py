"""Assemble yearly reports from fetched statement lines and daily prices."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keelwatch.functions.numeric import finite_or_null
from keelwatch.limits import max_group_rows
from keelwatch.operators.lookup import pruning_filter
from keelwatch.operators.reports import latest

INCOME = "income"
BALANCE_SHEET = "balance_sheet"
VALUATION = "valuation"

# Maps each report amount column to its source: (statement type, line item).
LINE_ITEMS = {
    "total_revenue": (INCOME, "Total Revenue"),
    "net_income": (INCOME, "Net Income"),
    "current_assets": (BALANCE_SHEET, "Current Assets"),
    "current_liabilities": (BALANCE_SHEET, "Current Liabilities"),
    "total_assets": (BALANCE_SHEET, "Total Assets"),
    "total_liabilities": (BALANCE_SHEET, "Total Liabilities Net Minority Interest"),
    "stockholders_equity": (BALANCE_SHEET, "Stockholders Equity"),
    "interest_expense": (INCOME, "Interest Expense"),
    "ebit": (INCOME, "EBIT"),
    "retained_earnings": (BALANCE_SHEET, "Retained Earnings"),
    "market_cap": (VALUATION, "Market Cap"),
}

READY = "ready"

_DAYS_PER_YEAR = 365.25


def pivot_statements(statement_lines: DataFrame) -> DataFrame:
    """Pivot to one row per ticker and statement date, keeping the latest fetched values.

    Null dates are kept. ``has_income`` and ``has_balance_sheet`` flag which statements have a line
    on that date. Deduplication and pivoting share one aggregation, so narrow rows shuffle once.
    """
    type_col = F.col("statement_type")
    item_col = F.col("line_item")
    latest_values = [
        F.max_by(
            "value",
            F.when(
                (item_col == item) & (type_col == statement_type), F.col("fetched_at")
            ),
        )
        for statement_type, item in LINE_ITEMS.values()
    ]
    return statement_lines.groupBy("ticker", "report_date").agg(
        F.bool_or(type_col == INCOME).alias("has_income"),
        F.bool_or(type_col == BALANCE_SHEET).alias("has_balance_sheet"),
        *(value.alias(name) for name, value in zip(LINE_ITEMS, latest_values)),
    )


def to_report_records(statements: DataFrame) -> DataFrame:
    """Convert dated statements to reports. Missing items become 0 and non-finite ones null."""
    return statements.filter(F.col("report_date").isNotNull()).select(
        "ticker",
        "report_date",
        F.year("report_date").alias("year"),
        *(
            finite_or_null(F.coalesce(name, F.lit(0.0))).alias(name)
            for name in LINE_ITEMS
        ),
    )


def income_dates(statement_lines: DataFrame) -> DataFrame:
    """Return the ``ticker`` and ``report_date`` of every dated income statement line."""
    income_lines = statement_lines.filter(F.col("statement_type") == INCOME).dropna(
        subset="report_date"
    )
    return income_lines.select("ticker", "report_date")


def statement_coverage(statements: DataFrame) -> DataFrame:
    """Summarize which statement types each ticker has, and on how many dates."""
    has_date = F.col("report_date").isNotNull()
    return statements.groupBy("ticker").agg(
        F.count_if(has_date & F.col("has_income")).alias("income_dates"),
        F.count_if(has_date & F.col("has_balance_sheet")).alias("balance_dates"),
        F.bool_or("has_income").alias("any_income"),
        F.bool_or("has_balance_sheet").alias("any_balance_sheet"),
    )


def readiness_status() -> Column:
    """Derive a ticker's status from ``statement_coverage``: ready, or what it is missing."""
    has_income = F.col("any_income")
    has_balance_sheet = F.col("any_balance_sheet")
    return (
        F.when(has_income & has_balance_sheet, READY)
        .when(has_income, "no_balance_sheet")
        .when(has_balance_sheet, "no_income")
        .otherwise("no_statements")
    )


def join_universe_statements(universe: DataFrame, statements: DataFrame) -> DataFrame:
    """Left join the universe to its statements, adding ``readiness_status`` as ``status``.

    A company without statements gets one row with null statement columns. A ticker has at most
    one row per day, which bounds the window partition size.
    """
    ticker_window = Window.partitionBy("ticker")
    coverage_cols = {
        "any_income": F.bool_or("has_income").over(ticker_window),
        "any_balance_sheet": F.bool_or("has_balance_sheet").over(ticker_window),
    }
    joined_df = (
        universe.select("ticker")
        .join(statements, "ticker", "left")
        .withColumns(coverage_cols)
    )
    return joined_df.withColumn("status", readiness_status()).drop(*coverage_cols)


def assemble_reports(universe_statements: DataFrame) -> DataFrame:
    """Build one report, without a price, per income statement date of each ready company."""
    return to_report_records(
        universe_statements.filter((F.col("status") == READY) & F.col("has_income"))
    )


def get_skip_reasons(universe_statements: DataFrame) -> DataFrame:
    """Return the ``ticker`` and ``reason`` for skipped companies and undated statements."""
    is_undated = F.col("report_date").isNull() & F.col("has_income").isNotNull()
    reasons = F.array(
        F.nullif("status", F.lit(READY)), F.when(is_undated, "undated_statement")
    )
    return (
        universe_statements.select("ticker", F.explode(reasons).alias("reason"))
        .dropna()
        .distinct()
    )


def daily_closes(prices: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Return the latest fetched close per ticker and day, with non-finite values set to null.

    Callers that already sort the output of ``deduplicate_hot_tickers`` by ticker, day and fetch
    time can pass that ``window`` to deduplicate without another shuffle.
    """
    if window is None:
        latest_df = latest(prices, ["ticker", "price_date"], "fetched_at")
    else:
        is_latest_fetch = (
            ~F.lead("price_date").over(window).eqNullSafe(F.col("price_date"))
        )
        latest_df = (
            prices.withColumn("_last", is_latest_fetch).filter("_last").drop("_last")
        )
    return latest_df.drop("fetched_at").withColumn("close", finite_or_null("close"))


def deduplicate_hot_tickers(prices: DataFrame) -> DataFrame:
    """Deduplicate the prices of hot tickers so that a window per ticker stays bounded.

    One pass over two columns finds tickers with more rows than there are days in their year range,
    or than the per-task limit. These are scanned separately and reduced to the latest fetch per
    day. Other tickers are not shuffled, unless there are too many hot tickers for an IN list.
    Rows missing a ticker, date or fetch time are dropped.
    """
    num_years = F.year(F.max("price_date")) - F.year(F.min("price_date")) + 1
    row_limit = F.least(
        num_years * _DAYS_PER_YEAR, F.lit(max_group_rows(prices.sparkSession))
    )
    tickers = prices.groupBy("ticker").agg(
        (F.count("price_date") > row_limit).alias("floods")
    )
    hot_ticker_filter = pruning_filter(tickers.filter("floods"), "ticker")
    valid_df = prices.dropna(subset=["ticker", "price_date", "fetched_at"])
    deduplicated_df = latest(
        valid_df.filter(hot_ticker_filter), ["ticker", "price_date"], "fetched_at"
    )
    return valid_df.filter(~hot_ticker_filter).unionByName(deduplicated_df)


def yearly_closes(closes: DataFrame) -> DataFrame:
    """Aggregate ``daily_closes`` into day counts and a mean close per ticker and calendar year."""
    return closes.groupBy("ticker", F.year("price_date").alias("year")).agg(
        F.count("*").alias("trading_days"),
        F.count("close").alias("priced_days"),
        F.avg("close").alias("mean_close"),
    )


def lookup_close_prices(report_dates: DataFrame, prices: DataFrame) -> DataFrame:
    """Look up ``close_price`` and ``price_source`` for each distinct ticker and ``report_date``.

    Uses that day's close, falling back to the yearly mean and then to 0. A day or year that has
    rows but no valid close gives null and does not fall back further.

    The report dates are unioned into the aggregation that picks each day's latest fetch, so prices
    are read once with no join. Days without a report are then aggregated into one row per year.
    """
    lookup_keys = report_dates.select(
        "ticker", "report_date", F.col("report_date").alias("price_date")
    )
    close = finite_or_null("close")
    partial_aggs = (
        prices.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy("ticker", "price_date")
        .agg(
            F.max("report_date").alias("report_date"),
            F.max("fetched_at").alias("fetched_at"),
            F.max_by("close", "fetched_at").alias("close"),
        )
        .groupBy("ticker", F.year("price_date").alias("year"), "report_date")
        .agg(
            F.count("fetched_at").alias("days"),
            F.count(close).alias("priced_days"),
            F.sum(close).alias("total"),
        )
    )
    year_window = Window.partitionBy("ticker", "year")
    days, priced_days, total = (
        F.sum(c).over(year_window) for c in ("days", "priced_days", "total")
    )
    is_trading_day = F.col("days") > 0
    price = F.when(is_trading_day, F.col("total")).when(
        days > 0, F.try_divide(total, priced_days)
    )
    source = (
        F.when(is_trading_day, "exact_day")
        .when(days > 0, "year_mean")
        .otherwise("none")
    )
    return partial_aggs.select(
        "ticker",
        "report_date",
        price.otherwise(0.0).alias("close_price"),
        source.alias("price_source"),
    ).dropna(subset="report_date")


def with_close_price(reports: DataFrame, prices: DataFrame) -> DataFrame:
    """Join assembled reports to their ``lookup_close_prices`` results. Reads ``reports`` twice."""
    return reports.join(lookup_close_prices(reports, prices), ["ticker", "report_date"])
