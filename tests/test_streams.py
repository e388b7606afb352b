"""Tests that streaming results are independent of batch boundaries, restarts and replays."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from keelwatch.jobs.publishing import publish_by_id
from keelwatch.plans import streams_sql
from keelwatch.sources import files
from keelwatch.sources.messages import decode
from keelwatch.sources.numbered import BatchPartitionedTable
from keelwatch.sources.tables import read_table
from keelwatch.sources.topics import LATEST, FolderTopic, open_topic
from keelwatch.streaming.alerts import ArrivalAnomalies, BoardEntries, ZoneChanges
from keelwatch.streaming.intake import ReportLedger, ResendFilter
from keelwatch.streaming.leaderboards import CorrectedBoard, LiveBoard
from keelwatch.streaming.monitors import DailyIntake, SectorBenchmarks
from keelwatch.streaming.scoring import LiveScores
from keelwatch.streaming.state import BUCKETS_PER_YEAR, CompanyYearState
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_input_df,
    create_session,
)
from tests.odd_tables import (
    make_message,
    generate_edge_case_tables,
    make_amounts_for_score,
    write_rows,
    write_tables,
)

# Maps each reference SQL name to its job class, input tables and additional options.
JOBS = {
    "LIVE_LEADERBOARD": (LiveBoard, {}, {}),
    "LIVE_LEADERBOARD_CORRECTIONS": (CorrectedBoard, {}, {"compact_every": 2}),
    "LIVE_LEADERBOARD_FROM_ARCHIVE": (
        CorrectedBoard,
        {"archive": "annual_reports"},
        {},
    ),
    "STREAM_REPORT_LEDGER": (ReportLedger, {}, {}),
    "STREAM_SCORES": (LiveScores, {}, {}),
    "STREAM_SECTOR_BENCHMARKS": (SectorBenchmarks, {"companies": "companies"}, {}),
    "STREAM_ARRIVAL_ANOMALIES": (ArrivalAnomalies, {}, {}),
    "STREAM_BOARD_ENTRIES": (BoardEntries, {}, {}),
    "STREAM_ZONE_CHANGES": (ZoneChanges, {}, {"compact_every": 2}),
    "STREAM_DROP_RESENDS": (ResendFilter, {}, {"compact_every": 2}),
    "STREAM_DAILY_INTAKE": (DailyIntake, {}, {}),
}


class TopicFeeder:
    """Test helper that appends messages to a folder-backed topic, one file at a time."""

    def __init__(self, folder):
        self.folder = folder
        self.topic = FolderTopic(str(folder))
        folder.mkdir()

    def send(self, messages):
        file_count = len(list(self.folder.iterdir()))
        write_rows(self.folder / f"{file_count}.parquet", "report_messages", messages)
        return self.topic

    def send_scores(self, first_offset, scores):
        """Send one 2020 report per ticker, with amounts that produce the given score."""
        return self.send(
            make_message(
                offset, ticker=ticker, year=2020, **make_amounts_for_score(score)
            )
            for offset, (ticker, score) in enumerate(scores.items(), start=first_offset)
        )


@pytest.fixture
def feed(tmp_path):
    return TopicFeeder(tmp_path / "topic")


def delete_checkpoint_commit(destination, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash just before it commits."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (destination / "progress/checkpoint/commits" / name).unlink(missing_ok=True)


def places(leaderboard):
    return [(row.rank, row.ticker, row.z_score) for row in leaderboard.collect()]


@pytest.mark.parametrize("result", JOBS)
def test_matches_sql_after_each_batch_restart_and_replay(
    cramped, tmp_path_factory, side_by_side, result
):
    tables = generate_edge_case_tables()
    messages = tables.pop("report_messages")

    def check(result):
        folder = tmp_path_factory.mktemp(result)
        feed = TopicFeeder(folder / "topic")
        destination = folder / "out"
        job_cls, inputs, options = JOBS[result]
        for batch_id, (start, end) in enumerate(
            [(0, 300), (300, 303), (303, len(messages))]
        ):
            snapshot_dir = write_tables(
                folder / f"{end}", **tables, report_messages=messages[:end]
            )
            input_dfs = {
                option: read_table(cramped, snapshot_dir, name)
                for option, name in inputs.items()
            }
            topic = feed.send(messages[start:end])
            output_df = job_cls(
                cramped, str(destination), **input_dfs, **options
            ).catch_up(topic)
            assert_matches_sql(output_df, snapshot_dir, getattr(streams_sql, result))
            if batch_id == 1:
                delete_checkpoint_commit(destination, batch_id)

    side_by_side(check)


@pytest.fixture(scope="module")
def crashing_folders():
    """Under these folders, the first attempt at each table's batch 1 ends in a made-up crash."""
    folders = []
    crashed_paths = set()
    original_write = BatchPartitionedTable.write

    def write_or_crash(table, batch_id, df):
        if (
            batch_id == 1
            and table.path.startswith(tuple(folders))
            and table.path not in crashed_paths
        ):
            crashed_paths.add(table.path)
            raise OSError("made-up crash")
        return original_write(table, batch_id, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchPartitionedTable, "write", write_or_crash)
        yield folders


@pytest.mark.parametrize("result", [name for name in JOBS if name != "STREAM_SCORES"])
def test_recovers_from_crash_before_each_table_write(
    spark, odd_dir, tmp_path_factory, crashing_folders, side_by_side, result
):
    messages = generate_edge_case_tables()["report_messages"]

    def check(result):
        folder = tmp_path_factory.mktemp(result)
        crashing_folders.append(f"{folder}/")
        feed, (job_cls, inputs, options) = TopicFeeder(folder / "topic"), JOBS[result]
        input_dfs = {
            option: read_table(spark, odd_dir, name) for option, name in inputs.items()
        }
        job = job_cls(spark, str(folder / "out"), **input_dfs, **options)
        job.catch_up(feed.send(messages[:350]))
        feed.send(messages[350:])
        output_df, crash_count = None, 0
        while output_df is None:
            try:
                output_df = job.catch_up(feed.topic)
            except StreamingQueryException as exc:
                assert "made-up crash" in str(exc)
                crash_count += 1
        assert crash_count
        assert_matches_sql(output_df, odd_dir, getattr(streams_sql, result))

    side_by_side(check)


def test_interrupted_batch_completes_on_restart(spark, feed, tmp_path):
    destination = tmp_path / "out"
    CorrectedBoard(spark, str(destination)).catch_up(
        feed.send_scores(0, {"A": 1.0, "B": 2.0})
    )
    CorrectedBoard(spark, str(destination)).catch_up(feed.send_scores(2, {"A": 4.0}))
    delete_checkpoint_commit(destination, 1)
    (destination / "board/batch=1/_SUCCESS").unlink()

    job = CorrectedBoard(spark, str(destination))
    assert places(job.result()) == [(1, "B", 2.0), (2, "A", 1.0)]
    leaderboard = job.catch_up(feed.topic)
    assert places(leaderboard) == [(1, "A", 4.0), (2, "B", 2.0)]
    assert leaderboard.first().yearly_avg_z == 3.0


def test_batch_can_be_replayed_after_state_compaction(spark, feed, tmp_path):
    destination = tmp_path / "out"
    archived_report = {
        "report_id": 1,
        "ticker": "A",
        "year": 2020,
        **make_amounts_for_score(10.0),
    }
    options = {
        "archive": create_input_df(spark, "annual_reports", [archived_report]),
        "compact_every": 2,
    }
    job = CorrectedBoard(spark, str(destination), **options)
    job.catch_up(feed.send_scores(0, {"B": 2.0}))
    job.catch_up(feed.send_scores(1, {"A": 12.0}))
    delete_checkpoint_commit(destination, 1)
    for table in ("progress/market", "board"):
        (destination / table / "batch=1/_SUCCESS").unlink()

    leaderboard = CorrectedBoard(spark, str(destination), **options).catch_up(
        feed.topic
    )
    assert places(leaderboard) == [(1, "A", 12.0), (2, "B", 2.0)]
    assert leaderboard.first().yearly_avg_z == 7.0


def test_leader_correction_promotes_next_ranked_company(spark, feed, tmp_path):
    job = CorrectedBoard(spark, str(tmp_path / "out"), top=2)
    job.catch_up(feed.send_scores(10, {"A": 9.0, "B": 8.0, "C": 7.0, "D": 1e12}))
    assert places(job.catch_up(feed.send_scores(20, {"D": None, "A": 0.5}))) == [
        (1, "B", 8.0),
        (2, "C", 7.0),
    ]
    after_stale_update = job.catch_up(feed.send_scores(0, {"A": 99.0}))
    assert places(after_stale_update) == [(1, "B", 8.0), (2, "C", 7.0)]
    assert after_stale_update.first().yearly_avg_z == 5.17


def test_archive_seeds_leaderboard_only_once(spark, feed, tmp_path):
    reports = [
        {"report_id": 50, "ticker": "A", "year": 2020, **make_amounts_for_score(5.0)},
        {"report_id": 51, "ticker": "B", "year": 2019, **make_amounts_for_score(3.0)},
    ]

    def create_job():
        archive = create_input_df(spark, "annual_reports", reports)
        return CorrectedBoard(spark, str(tmp_path / "out"), archive=archive)

    assert places(create_job().catch_up(feed.topic)) == [(1, "B", 3.0), (1, "A", 5.0)]
    create_job().catch_up(feed.send_scores(0, {"A": 1.0}))
    assert places(create_job().catch_up(feed.topic)) == [(1, "B", 3.0), (1, "A", 1.0)]


def test_starting_at_latest_offset_skips_backlog_once(spark, feed, tmp_path):
    job = LiveScores(spark, str(tmp_path / "out"))
    assert job.catch_up(feed.send_scores(0, {"OLD": 1.0}), LATEST).isEmpty()
    scores = job.catch_up(feed.send_scores(1, {"NEW": 1.0}), LATEST)
    assert_same_rows(scores.select("ticker"), [("NEW",)])


def test_running_leaderboard_processes_new_messages(spark, feed, tmp_path):
    job = LiveBoard(spark, str(tmp_path / "out"))
    query = job.start(feed.send_scores(0, {"A": 1.0}), interval="200 milliseconds")
    try:
        query.processAllAvailable()
        assert places(job.result()) == [(1, "A", 1.0)]
        write_rows(
            tmp_path / "next.parquet", "report_messages", [make_message(1, ticker="B")]
        )
        (tmp_path / "next.parquet").rename(feed.folder / "next.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.quarantine.read_all().select("msg_offset", "reason"), [(1, "no_year")]
    )


def test_backlog_can_be_processed_in_multiple_batches(spark, feed, tmp_path):
    for offset in range(3):
        feed.send(
            [
                make_message(2 * offset, ticker="A", year=2020),
                make_message(2 * offset + 1),
            ]
        )
        time.sleep(0.02)
    job = ReportLedger(spark, str(tmp_path / "out"))
    job.catch_up(FolderTopic(str(feed.folder), max_files_per_batch=1))
    assert_same_rows(job.counts.read_all(), [(0, 1, 1), (1, 1, 1), (2, 1, 1)])


def test_backfilled_file_with_old_mtime_is_processed_once(spark, feed, tmp_path):
    job = LiveScores(spark, str(tmp_path / "out"))
    job.catch_up(feed.send_scores(0, {"A": 1.0}))
    feed.send_scores(1, {"B": 1.0})
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(feed.folder / "1.parquet", (one_year_ago, one_year_ago))
    job.catch_up(feed.topic)
    scores = job.catch_up(feed.send_scores(2, {"C": 1.0}))
    assert_same_rows(scores.select("ticker"), [("A",), ("B",), ("C",)])


@pytest.mark.parametrize(
    "result", [name for name in JOBS if JOBS[name][0].needs_offset_order]
)
def test_batching_preserves_offset_order_across_interleaved_files(
    spark, odd_dir, tmp_path_factory, side_by_side, result
):
    def check(result):
        folder = tmp_path_factory.mktemp(result)
        topic = FolderTopic(str(folder / "topic"))
        reports = read_table(spark, odd_dir, "annual_reports")
        publish_by_id(reports.repartition(4), "report_id", topic)
        topic.read(spark).write.parquet(str(folder / "report_messages.parquet"))
        job = JOBS[result][0](spark, str(folder / "out"))
        job.catch_up(topic.in_batches_of(2))
        delete_checkpoint_commit(folder / "out", 0)
        assert (
            assert_matches_sql(
                job.catch_up(topic), folder, getattr(streams_sql, result)
            )
            > 0
        )
        assert len(list((folder / "out").glob("*/batch=*"))) == 2

    side_by_side(check)


def test_split_micro_batch_resumes_at_unfinished_sub_batch(spark, feed, tmp_path):
    job = BoardEntries(spark, str(tmp_path / "out"), top=1)
    job.catch_up(feed.send_scores(0, {"A": 0.0}))
    for offset in range(5, 0, -1):
        feed.send_scores(offset, {"A": float(offset)})
    job.catch_up(feed.topic.in_batches_of(1))
    delete_checkpoint_commit(tmp_path / "out", 1)
    for marker in ("progress/batches/batch=1/_FINISHED-5", "entries/batch=5/_SUCCESS"):
        (tmp_path / "out" / marker).unlink()
    entries = job.catch_up(feed.topic).select("msg_offset", "previous_best")
    assert_same_rows(entries, enumerate([None, 0.0, 1.0, 2.0, 3.0, 4.0]))


def test_demoting_leader_rereads_only_its_bucket(spark, feed, tmp_path, monkeypatch):
    reread_counts = []
    original_after = CompanyYearState.after

    def read_and_record_count(*args):
        reread_counts.append((df := original_after(*args)).count())
        return df

    monkeypatch.setattr(CompanyYearState, "after", read_and_record_count)
    job = CorrectedBoard(spark, str(tmp_path / "out"), top=1)
    job.catch_up(
        feed.send_scores(0, {f"T{n}": float(n) for n in range(10 * BUCKETS_PER_YEAR)})
    )
    assert places(job.catch_up(feed.send_scores(1000, {"T639": 0.0}))) == [
        (1, "T638", 638.0)
    ]
    assert len(reread_counts) == 1 and reread_counts[0] < 30


def test_each_batch_is_repartitioned_only_when_needed(spark, feed, tmp_path):
    partition_counts = []
    cores = spark.sparkContext.defaultParallelism

    class PartitionCountingJob(LiveScores):
        def transform(self, messages):
            partition_counts.append(messages.rdd.getNumPartitions())
            return super().transform(messages)

    session = create_session(spark, {"spark.sql.files.maxPartitionBytes": "1m"})
    query = PartitionCountingJob(session, str(tmp_path / "out")).start(
        feed.topic, interval="1 second"
    )
    try:
        for name, file_count in (("few", 1), ("many", 2 * cores)):
            segment = TopicFeeder(tmp_path / name)
            for offset in range(file_count):
                segment.send([make_message(file_count + offset)])
            segment.folder.rename(feed.folder / name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert partition_counts == [cores, 2 * cores]


def test_uncommitted_batch_is_not_visible_downstream(
    spark, feed, tmp_path, monkeypatch
):
    upstream = ResendFilter(spark, str(tmp_path / "up"))
    deduplicated_dir = tmp_path / "up/passed"
    downstream = LiveScores(spark, str(tmp_path / "down"))
    original_rename = files.rename

    def crash_on_commit(spark, source, target):
        if target.startswith(str(deduplicated_dir)):
            raise OSError("made-up crash")
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(files, "rename", crash_on_commit)
        upstream.catch_up(feed.send_scores(0, {"A": 1.0, "B": 2.0}))
    assert list(deduplicated_dir.rglob("*.parquet"))
    assert downstream.catch_up(FolderTopic(str(deduplicated_dir))).isEmpty()
    upstream.catch_up(feed.topic)
    scores = downstream.catch_up(FolderTopic(str(deduplicated_dir)))
    assert_same_rows(scores.select("msg_offset"), [(0,), (1,)])


def test_cross_company_comparison_requires_global_message_order(spark, tmp_path):
    with pytest.raises(ValueError, match="merge the topic"):
        BoardEntries(spark, str(tmp_path)).start(
            open_topic("kafka://a:9092/reports?keyed=true")
        )


def test_deduplicated_output_is_readable_as_topic(spark, feed, tmp_path):
    earnings = enumerate([1, 1.0, 2, 1])
    topic = feed.send(
        make_message(n, ticker="A", year=2020, ebit=ebit) for n, ebit in earnings
    )
    ResendFilter(spark, str(tmp_path / "out")).catch_up(topic)
    deduplicated_df = decode(FolderTopic(str(tmp_path / "out/passed")).read(spark))
    assert_same_rows(
        deduplicated_df.select("msg_offset", "ebit"), [(0, 1.0), (2, 2.0), (3, 1.0)]
    )


def test_alerts_reject_out_of_order_messages(spark, feed, tmp_path):
    job = BoardEntries(spark, str(tmp_path / "out"))
    job.catch_up(feed.send_scores(5, {"A": 1.0}))
    with pytest.raises(Exception, match="at or below offset 5"):
        job.catch_up(feed.send_scores(4, {"B": 2.0}))
    assert job.result().count() == 1


def test_rejects_existing_output_from_different_checkpoint(spark, feed, tmp_path):
    destination = str(tmp_path / "out")
    LiveScores(spark, destination).catch_up(feed.send_scores(0, {"A": 1.0}))
    with pytest.raises(ValueError, match="holds output"):
        LiveScores(spark, destination, str(tmp_path / "other")).start(feed.topic)


def test_rejects_checkpoint_from_different_job_or_leaderboard_size(
    spark, feed, tmp_path
):
    destination = str(tmp_path / "out")
    LiveBoard(spark, destination).catch_up(feed.topic)
    for other_job in (
        LiveBoard(spark, destination, top=10),
        CorrectedBoard(spark, destination),
    ):
        with pytest.raises(ValueError, match="was not started by"):
            other_job.start(feed.topic)
