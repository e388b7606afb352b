"""End-to-end tests for the CLI workflows shown in the README."""

import pytest

from keelwatch import cli
from keelwatch.plans import filings_sql, scores_sql, statements_sql
from keelwatch.streaming.leaderboards import LiveBoard
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture
def run(spark, data_root, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands the DATA and OUT path placeholders and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(line):
        command = line.replace("DATA", str(data_root / "sf0.001")).replace(
            "OUT", str(tmp_path)
        )
        cli.main(command.split())
        return capsys.readouterr().out

    return run_command


def test_filings_to_live_leaderboard(spark, run, data_root, tmp_path):
    run("parse-filings --html DATA/filing_pages.parquet --destination OUT/clean")
    run("publish-filings --dataset OUT/clean --topic OUT/topic")
    assert "Safe (Green)" in run(
        "stream leaderboard --topic OUT/topic --destination OUT/live"
    )
    board = LiveBoard(spark, str(tmp_path / "live")).result()
    assert_matches_sql(
        board, data_root / "sf0.001", filings_sql.FILINGS_TO_LIVE_LEADERBOARD
    )


def test_csv_files_to_live_leaderboard(spark, run, data_root, tmp_path):
    run("export-csv --archive DATA/annual_reports.parquet --destination OUT")
    run("load report_csv_lines --files OUT/reports_csv --data OUT/data")
    run(
        "publish-csv --lines OUT/data/report_csv_lines.parquet --topic OUT/topic --destination OUT"
    )
    run("stream leaderboard --topic OUT/topic --destination OUT/live --batch-size 4")
    board = LiveBoard(spark, str(tmp_path / "live")).result()
    assert_matches_sql(board, data_root / "sf0.001", scores_sql.CURRENT_LEADERBOARD)


def test_archive_to_predictions(spark, run, tmp_path):
    run("publish-archive --archive DATA/annual_reports.parquet --topic OUT/topic")
    run("training-set --topic OUT/topic --destination OUT")
    stdout = run(
        "train --training-table OUT/training_set --destination OUT/forest --trees 3"
    )
    assert all(
        word in stdout for word in ("class_probabilities", "debt_to_assets", "accuracy")
    )
    assert (
        "class_probabilities"
        in spark.read.parquet(str(tmp_path / "forest/predictions")).columns
    )
    run(
        "predict --archive DATA/annual_reports.parquet --model OUT/forest/model --destination OUT"
    )
    assert spark.read.parquet(str(tmp_path / "latest_predictions")).count() > 0


def test_universe_accepts_ticker_list(spark, run, data_root, tmp_path):
    _, expected = run_sql(
        data_root / "sf0.001",
        f"""SELECT ticker, report_date FROM ({statements_sql.STATEMENTS_TO_TRAINING_SET})
        QUALIFY dense_rank() OVER (ORDER BY ticker) <= 2""",
    )
    tickers = ",".join({"UNKNOWN", *(ticker for ticker, _ in expected)})
    run(
        f"statement-training-set --universe tickers:{tickers} --destination OUT "
        "--statements DATA/statement_lines.parquet --prices DATA/daily_prices.parquet"
    )
    stored = spark.read.parquet(str(tmp_path / "training_set"))
    assert_same_rows(stored.select("ticker", "report_date"), expected)
    assert ("UNKNOWN", "no_statements") in spark.read.parquet(
        str(tmp_path / "skipped")
    ).collect()


def test_long_leaderboard_output_is_not_truncated(spark, run, tmp_path):
    stdout = run(
        "leaderboard --archive DATA/annual_reports.parquet --destination OUT --top 20"
    )
    assert (
        stdout.count("performing")
        == spark.read.parquet(str(tmp_path / "board")).count()
        > 100
    )


def test_query_writes_result_to_destination(spark, run, data_root, tmp_path):
    run("query year_benchmarks --data DATA --destination OUT")
    stored = spark.read.parquet(str(tmp_path / "year_benchmarks"))
    assert_matches_sql(stored, data_root / "sf0.001", scores_sql.YEAR_BENCHMARKS)


@pytest.mark.parametrize(
    "line",
    [
        "query unknown --data DATA",
        "leaderboard --destination OUT",
        "parse-filings --destination OUT",
        "stream scores --topic OUT/topic --destination OUT --top 3",
        "stream sector-benchmarks --topic OUT/topic --destination OUT",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code
