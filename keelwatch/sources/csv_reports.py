"""Read and write the clean CSV report dataset, and parse raw CSV lines from external providers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.operators.reports import with_finite_amounts
from keelwatch.schemas import SCORING_AMOUNTS, SCORING_FIELDS, report_schema
from keelwatch.sources.files import revealed

CSV_SCHEMA = report_schema(SCORING_FIELDS)
FILINGS_CSV_SCHEMA = f"filing_id bigint, {CSV_SCHEMA}"

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FILE_DIALECT = {**_DIALECT, "header": "true", "lineSep": "\n"}

# Quoted fields may span lines, so files are not splittable. This limit keeps them near 100 MB.
_ROWS_PER_FILE = 1_000_000

# With the default null marker, Spark would also read a quoted empty string as null.
_UNUSED_NULL_MARKER = "\ufffe\ufffe"

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD}){{{len(SCORING_FIELDS) - 1}}}\z"
_YEAR = r"\A[0-9]{1,4}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def write_csv(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files, including headers, and return the data read back.

    Null and non-finite amounts become empty fields. All other values round-trip exactly.
    """
    writer = with_finite_amounts(reports).write.options(**_FILE_DIALECT)
    with revealed(reports.sparkSession, path) as staging_path:
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(staging_path)
    return read_csv(reports.sparkSession, path, reports.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str = CSV_SCHEMA
) -> DataFrame:
    """Read a clean CSV dataset with an explicit schema, failing on malformed values."""
    reader = spark.read.schema(schema).options(
        **_FILE_DIALECT, recursiveFileLookup="true"
    )
    return reader.csv(
        path, multiLine=True, nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header (line 1) and deduplicate the remaining rows."""
    return lines.filter(F.col("line_no") != 1).distinct()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed report fields and a rejection ``reason``, which is null for valid lines.

    A valid line has exactly ten well-formed fields, a ticker and a year of up to four digits.
    Amounts that are not finite decimal numbers become null without rejecting the line.
    """
    text = F.col("line_text")
    fields = F.col("_fields")
    string_schema = ", ".join(f"{name} string" for name in SCORING_FIELDS)
    parsed = F.when(
        text.rlike(_WELL_FORMED_LINE), F.from_csv(text, string_schema, _DIALECT)
    )
    year = _null_unless_matches(fields["year"], _YEAR).cast("int")
    reason = (
        F.when(fields.isNull(), "malformed")
        .when(fields["ticker"].isNull(), "no_ticker")
        .when(year.isNull(), "bad_year")
    )
    amounts = {
        name: _null_unless_matches(fields[name], _DECIMAL).cast("double")
        for name in SCORING_AMOUNTS
    }
    fields_df = with_pushdown_barrier(lines, _fields=parsed)
    typed_df = with_pushdown_barrier(
        fields_df, reason=reason, ticker=fields["ticker"], year=year, **amounts
    )
    return with_finite_amounts(typed_df.drop("_fields"))


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines``, with their reason and raw text."""
    return parsed_df.dropna(subset="reason").select(
        "file_name", "line_no", "reason", "line_text"
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text)
