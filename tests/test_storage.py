"""Tests that topics and tables stay correct across repeated, incremental and interrupted runs."""

from datetime import date, datetime, timezone

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from keelwatch import session
from keelwatch.jobs import intake
from keelwatch.jobs.intake import CompactedLedger, ReportArchive, route_messages
from keelwatch.jobs.merging import build_arrival_log, merge_partitions
from keelwatch.jobs.publishing import publish_by_id, publish_csv_lines
from keelwatch.plans import messages_sql
from keelwatch.sources import topics
from keelwatch.sources.messages import decode
from keelwatch.sources.numbered import BatchPartitionedTable, list_superseded_folders
from keelwatch.sources.tables import read_table, overwrite_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_input_df,
    create_session,
)
from tests.odd_tables import make_message


def test_batch_writes_are_idempotent_and_visible_only_when_complete(spark, tmp_path):
    table = BatchPartitionedTable(spark, str(tmp_path), "id bigint")
    table.write(0, spark.range(2))
    assert table.write(0, spark.range(99)).count() == 2
    table.write(1, spark.range(50))
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert table.read_all().count() == 2
    table.write(1, spark.range(3))
    assert (table.read_all().count(), table.read_last().count()) == (5, 3)


def test_retention_removes_only_snapshots_from_same_run(spark, tmp_path):
    BatchPartitionedTable(spark, str(tmp_path), "id bigint", keep=2).write(
        0, spark.range(1)
    )
    table = BatchPartitionedTable(spark, str(tmp_path), "id bigint", keep=2)
    for batch_id in range(4):
        table.write(batch_id, spark.range(1))
    assert table.numbers() == [0, 2, 3]
    table.write(50, spark.range(1))
    assert table.numbers() == [0, 3, 50]


def test_only_unreferenced_folders_are_listed_as_superseded(spark, tmp_path):
    for batch_id, rows in enumerate([[(1, 2019), (1, 2020)], [(2, 2020)]]):
        df = create_df(spark, "id int, year int", rows)
        schema = "id int, year int"
        BatchPartitionedTable(spark, f"{tmp_path}/log", schema).write(batch_id, df)
        BatchPartitionedTable(
            spark, f"{tmp_path}/progress/state", schema, keep=1
        ).write(batch_id, df)
        BatchPartitionedTable(spark, f"{tmp_path}/reports", schema, ["year"]).write(
            batch_id, df
        )
        overwrite_table(df, f"{tmp_path}/table")
    replaced_dir, *partition_dirs = (
        folder.partition(f"{tmp_path}/")[2]
        for folder in list_superseded_folders(spark, str(tmp_path))
    )
    assert replaced_dir.startswith(".table.")
    assert partition_dirs == ["progress/state/batch=0", "reports/batch=0/year=2020"]


def test_incremental_compaction_matches_full_compaction(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "report_messages")
    is_odd = F.col("msg_offset") % 2 != 0
    ledger = CompactedLedger(spark, str(tmp_path))
    ledger.fold(messages.filter(is_odd))
    ledger.fold(messages.filter(~is_odd))
    (tmp_path / "reports/batch=1/_SUCCESS").unlink()
    for _ in range(2):
        ledger.fold(messages)
        assert_matches_sql(ledger.read(), odd_dir, messages_sql.COMPACT_REPORT_LEDGER)


def test_incremental_merge_matches_full_merge(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "report_messages")
    is_odd = F.col("msg_offset") % 2 != 0
    archive = ReportArchive(spark, str(tmp_path))
    archive.load(read_table(spark, odd_dir, "annual_reports"))
    archive.merge(messages.filter(is_odd))
    archive.merge(messages.filter(~is_odd))
    (tmp_path / "reports/batch=1/_SUCCESS").unlink()
    for predicate in (~is_odd, is_odd):
        archive.load(read_table(spark, odd_dir, "annual_reports"))
        archive.merge(messages.filter(predicate))
        assert_matches_sql(archive.read(), odd_dir, messages_sql.UPSERT_REPORT_ARCHIVE)


def test_decodes_only_new_messages_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    messages = [make_message(n, ticker=f"T{n}", year=2019 + n % 2) for n in range(21)]
    ledger = CompactedLedger(spark, str(tmp_path))
    decoded_counts = []
    merged_counts = []
    latest = intake.latest
    ledger.fold(create_input_df(spark, "report_messages", messages[:20]))

    def record_input_counts(func, counts):
        return lambda df, *args, **kwargs: counts.append(df.count()) or func(
            df, *args, **kwargs
        )

    monkeypatch.setattr(intake, "decode", record_input_counts(decode, decoded_counts))
    monkeypatch.setattr(intake, "latest", record_input_counts(latest, merged_counts))
    ledger.fold(create_input_df(spark, "report_messages", messages))
    assert [path.name for path in tmp_path.glob("reports/batch=1/year=*")] == [
        "year=2019"
    ]
    paths_before = set(tmp_path.rglob("*"))
    ledger.fold(create_input_df(spark, "report_messages", messages))
    assert (decoded_counts, merged_counts, set(tmp_path.rglob("*"))) == (
        [1],
        [1],
        paths_before,
    )
    assert ledger.read().count() == 21


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimized plan of the last batch written to each table, keyed by table name."""
    plans = {}
    original_write = BatchPartitionedTable.write

    def record_plan_and_write(table, batch_id, df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        plans[table.path.rpartition("/")[2]] = plan
        return original_write(table, batch_id, df)

    monkeypatch.setattr(BatchPartitionedTable, "write", record_plan_and_write)
    return plans


def test_bulk_merge_scans_stored_reports_once(
    cramped, data_root, tmp_path, written_plans
):
    data_dir = str(data_root / "sf0.01")
    archive = ReportArchive(cramped, str(tmp_path))
    archive.load(read_table(cramped, data_dir, "annual_reports"))
    archive.merge(read_table(cramped, data_dir, "report_messages"))
    assert_matches_sql(archive.read(), data_dir, messages_sql.UPSERT_REPORT_ARCHIVE)
    file_scans = {
        name: plan.count("- Relation [") for name, plan in written_plans.items()
    }
    assert file_scans == {"offsets": 0, "ranges": 0, "reports": 1}
    assert "Join" not in written_plans["reports"]
    assert written_plans["reports"].count("max_by(") == 1


def test_small_merge_passes_through_unchanged_reports(either, tmp_path, written_plans):
    archive = ReportArchive(either, str(tmp_path))
    archive.load(
        create_input_df(
            either, "annual_reports", [(n, f"T{n}", 2020) for n in range(50)]
        )
    )
    archive.merge(
        create_input_df(
            either, "report_messages", [make_message(0, ticker="T0", year=2020)]
        )
    )
    assert (
        "Join" in written_plans["reports"]
        and written_plans["reports"].count("max_by(") > 1
    )
    assert_same_rows(
        archive.read().groupBy("action").count(), [("kept", 49), ("updated", 1)]
    )


def test_duplicate_malformed_and_late_messages_affect_only_their_keys(either, tmp_path):
    keys = [
        ("A", 2020),
        ("A", 2020),
        ("B", 2020),
        ("A", 2019),
        (None, 2020),
        ("C", None),
    ]
    reports = [
        {"report_id": n, "ticker": ticker, "year": year, "ebit": float(n)}
        for n, (ticker, year) in enumerate(keys)
    ]
    newer = [make_message(n, ticker="A", year=2020) for n in range(1000, 1500)]
    newer += [make_message(1500, year=2019), {"msg_offset": 1501}]
    older = [
        make_message(n, ticker=("A", "")[n % 2], year=2020, ebit=n) for n in range(500)
    ]
    archive = ReportArchive(either, str(tmp_path))
    archive.load(create_input_df(either, "annual_reports", reports))
    for batch in ([], newer, older, newer + older):
        archive.merge(create_input_df(either, "report_messages", batch))
    assert_same_rows(
        archive.read().select("ticker", "year", "action", "ebit"),
        [
            ("A", 2019, "kept", 3.0),
            ("A", 2020, "updated", None),
            ("B", 2020, "kept", 2.0),
            ("", 2020, "inserted", 499.0),
        ],
    )
    assert len(list(tmp_path.glob("reports/batch=*/year=2019"))) == 1


def test_bulk_compaction_counts_each_message_once(
    cramped, data_root, tmp_path, written_plans
):
    data_dir = str(data_root / "sf0.01")
    messages = read_table(cramped, data_dir, "report_messages")
    ledger = CompactedLedger(cramped, str(tmp_path))
    ledger.fold(messages.filter("msg_offset % 5 = 0"))
    ledger.fold(messages)
    assert written_plans["reports"].count("- Relation [") == 1
    assert_matches_sql(ledger.read(), data_dir, messages_sql.COMPACT_REPORT_LEDGER)


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(spark.range(2), path)
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(
            spark.range(5).filter(F.raise_error("made-up failure").isNull()), path
        )
    assert spark.read.parquet(path).count() == 2
    assert overwrite_table(spark.read.parquet(path).limit(1), path).count() == 1


def test_republishing_sends_only_changed_reports(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    for ebit in (1.0, 1.0, 2.0, 1.0):
        rows = [(1, "A", 2020, 5.0), (2, "B", 2020, ebit)]
        reports = create_df(spark, "id int, ticker string, year int, ebit double", rows)
        publish_by_id(reports, "id", topic)
    published = decode(topic.read(spark)).orderBy("msg_offset").collect()
    assert [row.ebit for row in published] == [5.0, 1.0, 2.0, 1.0]


def test_every_message_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    messages = read_table(spark, odd_dir, "report_messages")
    routed = route_messages(messages, str(tmp_path))
    offsets = routed.accepted.select("msg_offset").union(
        routed.quarantine.select("msg_offset")
    )
    assert_same_rows(offsets, messages.select("msg_offset").collect())
    assert routed.accepted_count + routed.quarantined_count == messages.count()


def test_archive_round_trips_through_topic(spark, odd_dir, tmp_path):
    archive = read_table(spark, odd_dir, "annual_reports")
    topic = topics.FolderTopic(str(tmp_path))
    publish_by_id(archive, "report_id", topic)
    published = decode(
        topics.with_origin_columns(topic.read(spark), "report_id bigint")
    )

    def to_published_value(value):
        if isinstance(value, date):
            return value.isoformat()
        return None if isinstance(value, float) and value - value != 0 else value

    expected = {tuple(map(to_published_value, report)) for report in archive.collect()}
    assert set(published.select(*archive.columns).collect()) == expected


def test_later_publications_get_higher_offsets(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path))
    for ids in ([7, 3], [-2, 5]):
        reports = create_df(spark, "id bigint, year int", [(n, n) for n in ids])
        publish_by_id(reports.withColumn("ticker", F.lit("A")), "id", topic)
    years = decode(topic.read(spark)).orderBy("msg_offset").select("year")
    assert [row.year for row in years.collect()] == [3, 7, -2, 5]


def test_publishing_tolerates_task_retries(spark, tmp_path):
    @F.udf("string", useArrow=True)
    def fail_on_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return text

    rows = [
        ("a.csv", n, f"T,{n},1,1,1,1,1,1,1,1" if n % 9 else "bad")
        for n in range(1, 100)
    ]
    lines = create_input_df(spark, "report_csv_lines", rows)
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    publish_csv_lines(
        lines.withColumn("line_text", fail_on_first_attempt("line_text")),
        topic,
        str(tmp_path),
    )
    published = decode(topic.read(spark)).orderBy("msg_offset").select("year").collect()
    assert [row.year for row in published] == [n for n in range(2, 100) if n % 9]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 11


def test_open_topic_parses_uri():
    assert topics.open_topic("s3a://bucket/topic") == topics.FolderTopic(
        "s3a://bucket/topic"
    )
    options = topics.open_topic("kafka://a:9092,b:9092/reports").source_options(
        topics.LATEST
    )
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("reports", "latest")
    with pytest.raises(ValueError, match="host:port/name"):
        topics.open_topic("kafka://a:9092")


def test_topics_accept_options_and_batch_size():
    assert topics.open_topic("folder").in_batches_of(2) == topics.FolderTopic(
        "folder", 2
    )
    topic = topics.open_topic(
        "kafka://a:9092/reports?failOnDataLoss=false"
    ).in_batches_of(500)
    expected = {
        "subscribe": "reports",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected.items() <= topic.source_options(topics.EARLIEST).items()


def test_kafka_round_trip_preserves_message_and_origin(spark):
    reports = create_df(
        spark, "id bigint, ticker string, year int", [(9, "Ａ", 2020), (4, "Ａ", 2020)]
    )
    records = topics.to_kafka_records(
        topics.build_outgoing_messages(reports, "id", ["id"])
    )
    consumed_records = records.withColumns(
        {
            "value": F.col("value").cast("binary"),
            "partition": F.spark_partition_id(),
            "offset": F.monotonically_increasing_id() % 1000,
            "timestamp": F.lit(datetime(2025, 3, 1, 23, 59, tzinfo=timezone.utc)),
        }
    )
    messages = topics.with_origin_columns(
        topics.from_kafka_records(consumed_records, keyed=True), "id bigint"
    )
    actual = (
        decode(messages)
        .orderBy("msg_offset")
        .select("id", "ticker", "sent_at")
        .collect()
    )
    assert actual == [(n, "Ａ", datetime(2025, 3, 1, 23, 59)) for n in (4, 9)]
    with pytest.raises(Exception, match="several partitions"):
        topics.from_kafka_records(
            consumed_records.withColumn("partition", F.lit(1))
        ).collect()


def test_only_keys_with_multiple_versions_are_sent_by_single_task(spark):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    rows = [
        (n, "COPIED", 2020, 1.0) if n % 2 else (n, "REVISED", 2020, n)
        for n in range(200)
    ]
    reports = create_df(
        session, "id bigint, ticker string, year int, ebit double", rows
    )

    def count_tasks_per_key(ordered):
        records = topics.to_kafka_records(
            topics.build_outgoing_messages(reports, "id", ["id"]), ordered
        )
        key_partitions = records.select("key", F.spark_partition_id()).distinct()
        return dict(key_partitions.groupBy("key").count().collect())

    assert count_tasks_per_key(ordered=True) == {"COPIED|2020": 8, "REVISED|2020": 1}
    assert count_tasks_per_key(ordered=False)["REVISED|2020"] > 1


def test_latest_correction_is_current_across_partitions(spark, tmp_path):
    def merge(*records):
        report = make_message(0, ticker="A", year=2020)["value"]
        rows = [
            (partition, offset, datetime(2025, month, 1), report)
            for partition, offset, month in records
        ]
        schema = "partition int, offset bigint, timestamp timestamp_ntz, value string"
        return merge_partitions(create_df(spark, schema, rows), str(tmp_path))

    initial_records = [(0, 900, 3), (0, 900_000, 1), (1, 5, 4), (1, 4, 2)]
    merge(*initial_records)
    merge(*initial_records)
    log = (
        build_arrival_log(merge(*initial_records, (1, 6, 1)))
        .orderBy("arrival_no")
        .collect()
    )
    assert [
        (*row[:2], row.arrived_at.month, row.arrival_no, row.is_current) for row in log
    ] == [
        (1, 4, 2, 1, False),
        (0, 900, 3, 2, False),
        (0, 900_000, 3, 3, False),
        (1, 5, 4, 4, False),
        (1, 6, 4, 5, True),
    ]
    assert topics.FolderTopic(str(tmp_path / "messages")).read(spark).count() == 5


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    assert checkpoint_dir in session.new_scratch_dir(spark)
    assert "Scan ExistingRDD" in str(
        session.materialize(spark.range(3))._jdf.queryExecution()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.keelwatch.neverSet")
    with pytest.raises(ValueError, match="all executors share"):
        session.get_shared_dir(spark)
