"""Run Keelwatch's jobs and queries from the command line.

Each command is a function in this module. Its keyword parameters become CLI options, and those
without a default are required. A returned DataFrame is printed: leaderboards in full, other
tables up to a row limit.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import (
    boards,
    chains,
    datasets,
    intake,
    merging,
    publishing,
    training,
)
from keelwatch.ml.forest import DEFAULT_FOREST, ForestSettings, load_model, save_model
from keelwatch.operators.ranking import LEADERBOARD_COLUMNS, LEADERBOARD_SIZE
from keelwatch.plans.catalog import QUERIES
from keelwatch.session import build_session
from keelwatch.sources.deliveries import FILE_READERS, read_lines
from keelwatch.sources.numbered import list_superseded_folders
from keelwatch.sources.tables import (
    create_literal_df,
    read_with_schema,
    overwrite_table,
    table_path,
)
from keelwatch.sources.topics import EARLIEST, LATEST, KafkaTopic, Topic, open_topic
from keelwatch.streaming.alerts import ArrivalAnomalies, BoardEntries, ZoneChanges
from keelwatch.streaming.intake import ReportLedger, ResendFilter
from keelwatch.streaming.leaderboards import CorrectedBoard, LiveBoard
from keelwatch.streaming.monitors import DailyIntake, SectorBenchmarks
from keelwatch.streaming.scoring import LivePredictions, LiveScores

STREAM_JOBS = {
    "leaderboard": LiveBoard,
    "corrected-leaderboard": CorrectedBoard,
    "scores": LiveScores,
    "predictions": LivePredictions,
    "ledger": ReportLedger,
    "drop-resends": ResendFilter,
    "sector-benchmarks": SectorBenchmarks,
    "daily-intake": DailyIntake,
    "anomalies": ArrivalAnomalies,
    "board-entries": BoardEntries,
    "zone-changes": ZoneChanges,
}

_POSITIONALS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {
        "choices": list(STREAM_JOBS),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
    "table": {
        "choices": list(FILE_READERS),
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
}
_OPTIONS = {
    "archive": {"help": "Parquet table of annual reports"},
    "batch_size": {
        "type": int,
        "help": "most files, or Kafka messages, in one micro-batch",
    },
    "companies": {"help": "Parquet table of companies and their sectors"},
    "consecutive_years": {
        "action": "store_true",
        "help": "label by the very next year only",
    },
    "current_only": {"action": "store_true", "help": "count a company's year once"},
    "data": {"help": "folder of input tables"},
    "dataset": {"help": "destination of an earlier parse-filings"},
    "destination": {"help": "folder under which the results are stored"},
    "files": {"help": "folder of delivered files"},
    "html": {"help": "Parquet table of HTML filings"},
    "interval": {
        "help": "keep running, with a batch every so often, e.g. '30 seconds'"
    },
    "lines": {"help": "Parquet table of delivered CSV lines"},
    "max_depth": {"type": int, "help": "depth of the trees"},
    "model": {"help": "folder of a stored model"},
    "pdf": {"help": "Parquet table of PDF filings"},
    "prices": {"help": "Parquet table of daily prices"},
    "progress": {
        "help": "folder for the checkpoint and state (default: DESTINATION/progress)"
    },
    "scale_by_all": {"action": "store_true", "help": "scale by the test rows too"},
    "seed": {"type": int, "help": "seed of the split and the forest"},
    "start_at": {"choices": [EARLIEST, LATEST], "help": "where a new stream begins"},
    "statements": {"help": "Parquet table of statement lines"},
    "top": {"type": int, "help": "places on the board"},
    "topic": {
        "type": open_topic,
        "help": "folder of messages, or kafka://host:port/name",
    },
    "training_table": {"help": "Parquet table written by training-set"},
    "trees": {"type": int, "help": "trees in the forest"},
    "universe": {"help": "Parquet table of companies, or tickers:AAA,BBB"},
}

_TICKER_LIST = "tickers:"
_SHOWN_ROWS = 100


def query(
    spark: SparkSession, name: str, data: str, destination: str | None = None
) -> DataFrame:
    """Run a predefined query over a folder of input tables."""
    result = QUERIES[name](spark, data)
    return overwrite_table(result, f"{destination}/{name}") if destination else result


def load(spark: SparkSession, table: str, files: str, data: str) -> None:
    """Append CSV files, or filings stored as TICKER/YEAR/ID.html or .pdf, to an input table."""
    FILE_READERS[table](spark, files).write.mode("append").parquet(
        table_path(data, table)
    )


def parse_filings(
    spark: SparkSession,
    destination: str,
    html: str | None = None,
    pdf: str | None = None,
) -> DataFrame:
    """Ingest a batch of HTML or PDF filings into the clean CSV dataset."""
    if not html and not pdf:
        raise SystemExit("parse-filings needs --html, --pdf or both")
    pages = read_with_schema(spark, html, "filing_pages") if html else None
    pdfs = read_with_schema(spark, pdf, "filing_pdfs") if pdf else None
    return datasets.ingest_filings(spark, destination, pages, pdfs)


def filings_to_board(
    spark: SparkSession, html: str, topic: Topic, destination: str
) -> DataFrame:
    """Parse and publish unpublished HTML filings, then update the live leaderboard."""
    return chains.run_filings_pipeline(
        read_with_schema(spark, html, "filing_pages"), topic, destination
    )


def export_csv(spark: SparkSession, archive: str, destination: str) -> DataFrame:
    """Write the archive's current reports as CSV."""
    return datasets.export_archive(_read_archive(spark, archive), destination)


def publish_statements(
    spark: SparkSession,
    universe: str,
    statements: str,
    prices: str,
    topic: Topic,
    destination: str,
) -> None:
    """Assemble reports from statements and prices, and publish them."""
    sources = _load_statement_inputs(spark, universe, statements, prices)
    publishing.publish_statements(*sources, topic, destination)


def publish_archive(spark: SparkSession, archive: str, topic: Topic) -> None:
    """Replay the archive as messages."""
    publishing.publish_by_id(_read_archive(spark, archive), "report_id", topic)


def publish_filings(spark: SparkSession, dataset: str, topic: Topic) -> None:
    """Publish the reports extracted from filings, skipping those already published."""
    chains.publish_filings(spark, dataset, topic)


def publish_csv(
    spark: SparkSession, lines: str, topic: Topic, destination: str
) -> None:
    """Publish valid CSV lines and quarantine invalid ones."""
    publishing.publish_csv_lines(
        read_with_schema(spark, lines, "report_csv_lines"), topic, destination
    )


def publish_json(spark: SparkSession, files: str, topic: Topic) -> None:
    """Publish reports from JSON Lines files."""
    publishing.publish_json_lines(read_lines(spark, files), topic)


def merge_topic(spark: SparkSession, topic: Topic, destination: str) -> None:
    """Append a Kafka topic's new records, in arrival order, to the topic DESTINATION/messages."""
    if not isinstance(topic, KafkaTopic):
        raise SystemExit(
            "merge-topic needs a Kafka topic; a folder has one order already"
        )
    merging.merge_partitions(topic.records(spark), destination)


def quarantine(spark: SparkSession, topic: Topic, destination: str) -> None:
    """Validate the topic's messages and route them to the accepted or quarantine table."""
    intake.route_messages(topic.read(spark), destination)


def compact(spark: SparkSession, topic: Topic, destination: str) -> DataFrame:
    """Compact the topic's new messages into the table of current reports."""
    ledger = intake.CompactedLedger(spark, destination)
    ledger.fold(topic.read(spark))
    return ledger.read()


def upsert(
    spark: SparkSession, archive: str, topic: Topic, destination: str
) -> DataFrame:
    """Upsert the topic's reports into the stored archive."""
    report_archive = intake.ReportArchive(spark, destination)
    report_archive.load(_read_archive(spark, archive))
    report_archive.merge(topic.read(spark))
    return report_archive.read()


def leaderboard(
    spark: SparkSession,
    archive: str,
    destination: str,
    top: int = LEADERBOARD_SIZE,
    current_only: bool = False,
) -> DataFrame:
    """Write the yearly leaderboard for the archive."""
    return boards.write_archive_leaderboard(
        _read_archive(spark, archive), destination, top, current_only
    )


def statement_leaderboard(
    spark: SparkSession,
    universe: str,
    statements: str,
    destination: str,
    top: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Write the yearly leaderboard for the reports assembled from statements."""
    lines = read_with_schema(spark, statements, "statement_lines")
    return boards.write_statement_leaderboard(
        _load_universe(spark, universe), lines, destination, top
    )


def training_set(
    spark: SparkSession, topic: Topic, destination: str, consecutive_years: bool = False
) -> DataFrame:
    """Write the training table built from the topic's messages."""
    return training.write_training_set(
        topic.read(spark), destination, consecutive_years
    )


def statement_training_set(
    spark: SparkSession, universe: str, statements: str, prices: str, destination: str
) -> DataFrame:
    """Write the training table built from statements and prices."""
    sources = _load_statement_inputs(spark, universe, statements, prices)
    return training.write_statement_training_set(*sources, destination)


def train(
    spark: SparkSession,
    training_table: str,
    destination: str,
    trees: int = DEFAULT_FOREST.trees,
    max_depth: int = DEFAULT_FOREST.max_depth,
    seed: int = DEFAULT_FOREST.seed,
    scale_by_all: bool = False,
) -> DataFrame:
    """Train and evaluate the classifier, and save it to DESTINATION/model."""
    settings = ForestSettings(trees, max_depth, seed)
    result = training.train_classifier(
        spark, training_table, destination, settings, scale_by_all
    )
    return _save_and_show(spark, result, destination)


def learn(
    spark: SparkSession,
    universe: str,
    statements: str,
    prices: str,
    topic: Topic,
    destination: str,
) -> DataFrame:
    """Publish reports from statements and prices, then train the classifier on them and save it."""
    sources = _load_statement_inputs(spark, universe, statements, prices)
    result = chains.run_training_pipeline(*sources, topic, destination)
    return _save_and_show(spark, result, destination)


def predict(
    spark: SparkSession, archive: str, model: str, destination: str
) -> DataFrame:
    """Write the model's prediction for each company's most recent report."""
    predictions = training.predict_most_recent(_read_archive(spark, archive), model)
    return overwrite_table(predictions, f"{destination}/latest_predictions")


def stream(
    spark: SparkSession,
    job: str,
    topic: Topic,
    destination: str,
    progress: str | None = None,
    start_at: str = EARLIEST,
    interval: str | None = None,
    batch_size: int | None = None,
    top: int | None = None,
    archive: str | None = None,
    companies: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Start or resume a streaming job. With --interval, its result is printed as it changes."""
    job_options = {
        "top": top,
        "archive": archive and _read_archive(spark, archive),
        "companies": companies and read_with_schema(spark, companies, "companies"),
        "model": model and (lambda: load_model(spark, model)),
    }
    job_kwargs = {
        name: value for name, value in job_options.items() if value is not None
    }
    try:
        inspect.signature(STREAM_JOBS[job]).bind(
            spark, destination, progress, **job_kwargs
        )
    except TypeError as error:
        raise SystemExit(f"stream {job}: {error}") from None

    runner = STREAM_JOBS[job](spark, destination, progress, **job_kwargs)
    source = topic.in_batches_of(batch_size) if batch_size else topic
    streaming_query = runner.start(source, start_at, interval)
    last_shown_id = None
    while not streaming_query.awaitTermination(timeout=1):
        batch_ids = [
            batch.batchId
            for batch in streaming_query.recentProgress
            if batch.numInputRows
        ]
        if interval and batch_ids and batch_ids[-1] != last_shown_id:
            last_shown_id = batch_ids[-1]
            _show(runner.result())
    return runner.result()


def superseded(spark: SparkSession, destination: str) -> None:
    """List the superseded folders under a destination that no job needs. Nothing is deleted."""
    for folder in list_superseded_folders(spark, destination):
        print(folder)


COMMANDS = (
    query,
    load,
    parse_filings,
    filings_to_board,
    export_csv,
    publish_statements,
    publish_archive,
    publish_filings,
    publish_csv,
    publish_json,
    merge_topic,
    quarantine,
    compact,
    upsert,
    leaderboard,
    statement_leaderboard,
    training_set,
    statement_training_set,
    train,
    learn,
    predict,
    stream,
    superseded,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="keelwatch", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            flag = f"--{name.replace('_', '-')}"
            if name in _POSITIONALS:
                subparser.add_argument(name, **_POSITIONALS[name])
            elif parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, **_OPTIONS[name])
            else:
                subparser.add_argument(
                    flag, default=parameter.default, **_OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("keelwatch").setLevel(logging.INFO)
    result = command(build_session(f"keelwatch {command.__name__}"), **options)
    if result is not None:
        _show(result)


def _show(result: DataFrame) -> None:
    is_leaderboard = tuple(result.columns) == LEADERBOARD_COLUMNS
    result.show(result.count() if is_leaderboard else _SHOWN_ROWS, truncate=False)


def _save_and_show(
    spark: SparkSession, result: training.TrainingResult, destination: str
) -> DataFrame:
    save_model(spark, result.model, f"{destination}/model")
    _show(result.preview())
    _show(result.importances)
    return result.metrics


def _read_archive(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, "annual_reports")


def _load_universe(spark: SparkSession, universe: str) -> DataFrame:
    if not universe.startswith(_TICKER_LIST):
        return read_with_schema(spark, universe, "companies")
    tickers = sorted(set(universe.removeprefix(_TICKER_LIST).split(",")))
    return create_literal_df(spark, [[ticker] for ticker in tickers], "ticker string")


def _load_statement_inputs(
    spark: SparkSession, universe: str, statements: str, prices: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _load_universe(spark, universe),
        read_with_schema(spark, statements, "statement_lines"),
        read_with_schema(spark, prices, "daily_prices"),
    )
