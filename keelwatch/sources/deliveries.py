"""Ingest raw files from external providers into the input table schemas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_lookup
from keelwatch.session import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files under ``path`` as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read as parallel splits. Lines are numbered within each split, then offset by
    the line counts of the preceding splits, so no single task has to process a whole file.
    """
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("row"),
            F.make_valid_utf8("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("piece"))
    split_offsets = (
        lines.groupBy("file_name", "piece")
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .select("file_name", "piece", (last_line_no - F.col("last_row")).alias("shift"))
    )
    return join_lookup(
        lines, split_offsets, ["file_name", "piece"], skewed=False
    ).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line_text")


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<ticker>/<year>/<filing id>.html`` files as ``filing_pages``."""
    html = F.make_valid_utf8(F.col("content").cast("string"))
    return (
        _read_filing_files(spark, folder, "{html,htm}")
        .withColumn("html", html)
        .drop("content")
    )


def read_pdf_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<ticker>/<year>/<filing id>.pdf`` files as ``filing_pdfs``."""
    return _read_filing_files(spark, folder, "pdf").withColumnRenamed("content", "pdf")


def _read_filing_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read binary filings. The file name is the filing ID, so a non-numeric name is an error."""
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*.{extension}"
    )
    ticker, year, file_name = (
        F.split_part("path", F.lit("/"), F.lit(n)) for n in (-3, -2, -1)
    )
    filing_id = F.regexp_extract(file_name, r"\A(\d+)\.\w+\z", 1).try_cast("bigint")
    error_message = F.format_string("%s is not named by its filing id", "path")
    return files_df.select(
        F.coalesce(filing_id, F.raise_error(error_message)).alias("filing_id"),
        ticker.alias("ticker"),
        year.try_cast("int").alias("year"),
        "content",
    )


# Directory reader for each input table that is loaded from raw files.
FILE_READERS = {
    "report_csv_lines": read_lines,
    "filing_pages": read_html_files,
    "filing_pdfs": read_pdf_files,
}
