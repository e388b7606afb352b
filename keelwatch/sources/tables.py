"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.schemas import AMOUNTS, report_schema
from keelwatch.sources.files import revealed

TABLE_SCHEMAS = {
    "companies": "ticker string, company_name string, sector string",
    "statement_lines": (
        "ticker string, report_date date, statement_type string, line_item string, "
        "value double, fetched_at timestamp_ntz"
    ),
    "daily_prices": "ticker string, price_date date, close double, fetched_at timestamp_ntz",
    "report_messages": "msg_offset bigint, sent_at timestamp_ntz, value string",
    "annual_reports": (
        f"report_id bigint, ticker string, year int, report_date date, {report_schema(AMOUNTS)}"
    ),
    "report_csv_lines": "file_name string, line_no bigint, line_text string",
    "filing_pages": "filing_id bigint, ticker string, year int, html string",
    "filing_pdfs": "filing_id bigint, ticker string, year int, pdf binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table via a staging directory and return the data read back."""
    with revealed(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as model metrics, without Python workers."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    typed_records = records.cast(f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(F.inline(typed_records))
    return df if rows else df.limit(0)
