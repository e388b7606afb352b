"""Write the clean CSV dataset, from the archive or from collected filings."""

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.operators.lookup import join_lookup
from keelwatch.operators.reports import current_reports, latest
from keelwatch.schemas import COMPANY_YEAR, SCORING_AMOUNTS, SCORING_FIELDS
from keelwatch.session import materialize, spread
from keelwatch.sources import files
from keelwatch.sources.csv_reports import FILINGS_CSV_SCHEMA, read_csv, write_csv
from keelwatch.sources.html_filings import extract_html_figures
from keelwatch.sources.pdf_filings import extract_pdf_figures
from keelwatch.sources.tables import overwrite_table

HTML, PDF = SOURCES = ("html", "pdf")


def export_archive(archive: DataFrame, destination: str) -> DataFrame:
    """Overwrite ``destination/reports_csv`` with the current reports, and read it back."""
    current_df = current_reports(
        archive.select("report_id", *SCORING_FIELDS), "report_id"
    )
    return write_csv(current_df.select(*SCORING_FIELDS), f"{destination}/reports_csv")


def ingest_filings(
    spark: SparkSession,
    destination: str,
    pages: DataFrame | None = None,
    pdfs: DataFrame | None = None,
) -> DataFrame:
    """Ingest HTML and PDF filings, and return the updated ``destination/clean_csv``.

    Filings are deduplicated by company and year. Within a format, the highest ID is kept. Across
    formats, the filing with more non-null amounts is kept, preferring HTML on a tie. Filings
    missing a ticker, a year or all figures are listed in ``destination/quarantine``. Ingestion is
    idempotent, and batches may arrive in any order.
    """
    for batch_df, store_fn in ((pages, store_html_filings), (pdfs, store_pdf_filings)):
        if batch_df is not None:
            store_fn(batch_df, destination)
    filings = read_filings(spark, destination).withColumn("reason", _rejection_reason())
    rejected_df = filings.dropna(subset="reason")
    overwrite_table(
        rejected_df.select("source", "filing_id", *COMPANY_YEAR, "reason"),
        f"{destination}/quarantine",
    )

    valid_df = filings.filter(F.col("reason").isNull()).drop("reason")
    latest_by_source = latest(
        valid_df, [*COMPANY_YEAR, "source"], "filing_id", filings=F.count("*")
    )
    priority = 2 * _count_non_null_amounts() + (F.col("source") == HTML).cast("int")
    current_df = latest(
        latest_by_source, COMPANY_YEAR, priority, filings=F.sum("filings")
    )
    columns = (*COMPANY_YEAR, "source", "filing_id", "filings", *SCORING_AMOUNTS)
    return write_csv(current_df.select(*columns), f"{destination}/clean_csv")


def store_html_filings(pages: DataFrame, destination: str) -> DataFrame:
    """Append figures from new pages to ``destination/filings_csv/html`` and return all rows."""
    return _append_new_filings(
        pages, extract_html_figures, _figures_path(destination, HTML)
    )


def store_pdf_filings(pdfs: DataFrame, destination: str) -> DataFrame:
    """Append figures from new PDFs to ``destination/filings_csv/pdf`` and return all rows."""
    return _append_new_filings(
        pdfs, extract_pdf_figures, _figures_path(destination, PDF)
    )


def read_filings_by_source(spark: SparkSession, destination: str) -> list[DataFrame]:
    """Return one DataFrame of extracted figures per stored format, with a ``source`` column."""
    paths = {source: _figures_path(destination, source) for source in SOURCES}
    source_dfs = [
        read_csv(spark, path, FILINGS_CSV_SCHEMA).withColumn("source", F.lit(source))
        for source, path in paths.items()
        if files.exists(spark, path)
    ]
    if not source_dfs:
        raise FileNotFoundError(f"no filings are stored under {destination}")
    return source_dfs


def read_filings(spark: SparkSession, destination: str) -> DataFrame:
    """Read the figures of all filings stored under ``destination``, across all formats."""
    return reduce(DataFrame.union, read_filings_by_source(spark, destination))


def _figures_path(destination: str, source: str) -> str:
    return f"{destination}/filings_csv/{source}"


def _append_new_filings(
    filings: DataFrame, extract_fn: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Parse and append new filings, filtering by ID first to avoid reparsing stored ones."""
    spark = filings.sparkSession
    if files.exists(spark, path):
        existing_df = read_csv(spark, path, FILINGS_CSV_SCHEMA)
        new_ids = materialize(
            filings.select("filing_id").subtract(existing_df.select("filing_id"))
        )
        if new_ids.isEmpty():
            return existing_df
        filings = join_lookup(
            _repartition_if_needed(filings), new_ids, ["filing_id"], "left_semi"
        )
    else:
        filings = _repartition_if_needed(filings)
    write_csv(extract_fn(filings), f"{path}/delivery-{uuid.uuid4().hex}")
    return read_csv(spark, path, FILINGS_CSV_SCHEMA)


def _repartition_if_needed(filings: DataFrame) -> DataFrame:
    """Repartition filings only if most cores would be idle, since it shuffles whole documents.

    The file count also caps the parallelism estimate, because all but one of a file's splits
    may be empty.
    """
    num_tasks = min(filings.rdd.getNumPartitions(), len(filings.inputFiles()))
    num_cores = filings.sparkSession.sparkContext.defaultParallelism
    return spread(filings) if num_tasks < num_cores / 2 else filings


def _count_non_null_amounts() -> Column:
    return sum(F.col(name).isNotNull().cast("int") for name in SCORING_AMOUNTS)


def _rejection_reason() -> Column:
    return (
        F.when(F.col("ticker").isNull(), "no_ticker")
        .when(F.col("year").isNull(), "no_year")
        .when(_count_non_null_amounts() == 0, "no_figures")
    )
