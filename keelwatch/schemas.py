"""Annual report fields and schemas shared by all sources and sinks."""

from collections.abc import Iterable

COMPANY_YEAR = ("ticker", "year")

# Monetary report fields, in the order used by messages and tables.
AMOUNTS = (
    "total_revenue",
    "net_income",
    "current_assets",
    "current_liabilities",
    "total_assets",
    "total_liabilities",
    "stockholders_equity",
    "interest_expense",
    "ebit",
    "close_price",
    "retained_earnings",
    "market_cap",
)

# Amounts required for the Z-Score, in the column order of the CSV dataset.
SCORING_AMOUNTS = (
    "total_assets",
    "current_assets",
    "current_liabilities",
    "total_liabilities",
    "retained_earnings",
    "ebit",
    "market_cap",
    "total_revenue",
)

TRAINING_AMOUNTS = tuple(
    n for n in AMOUNTS if n not in ("retained_earnings", "market_cap")
)

REPORT_FIELDS = (*COMPANY_YEAR, "report_date", *AMOUNTS)
SCORING_FIELDS = (*COMPANY_YEAR, *SCORING_AMOUNTS)

# Amounts are doubles because floats lose precision at balance sheet magnitudes.
FIELD_TYPES = {
    "ticker": "string",
    "year": "int",
    "report_date": "string",
    **dict.fromkeys(AMOUNTS, "double"),
}

# Schema of the per-message scores that streaming jobs store and publish.
TOPIC_SCORE_SCHEMA = "msg_offset bigint, ticker string, year int, z_score double"


def report_schema(fields: Iterable[str] = REPORT_FIELDS) -> str:
    """Return the DDL schema for the given report fields, using their message types."""
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)
