"""Publish reports from any supported source as JSON messages, exactly once.

Each message records its source row. A row is published only if the topic has no message for it or
the latest one has a different payload, so jobs are idempotent and can resume after a failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.jobs.statements import assemble_statements
from keelwatch.schemas import COMPANY_YEAR
from keelwatch.session import materialize
from keelwatch.sources.csv_reports import data_lines, parse_lines, get_rejected_lines
from keelwatch.sources.messages import decode
from keelwatch.sources.tables import overwrite_table
from keelwatch.sources.topics import Topic, build_outgoing_messages

_LINE_KEY = ("file_name", "line_no")


def publish_by_id(reports: DataFrame, id_col: str, topic: Topic) -> None:
    """Publish reports in the order given by a unique numeric id column, without sorting.

    If there is a ``source`` column, ids only need to be unique within each source.
    """
    origin_cols = [name for name in ("source", id_col) if name in reports.columns]
    _publish_new_messages(topic, build_outgoing_messages(reports, id_col, origin_cols))


def publish_statements(
    universe: DataFrame,
    lines: DataFrame,
    prices: DataFrame,
    topic: Topic,
    destination: str,
) -> None:
    """Assemble and publish one report per company and statement date, in date order per company.

    Records skipped during assembly are written to ``destination/skipped``.
    """
    origin_cols = ["ticker", "report_date"]
    reports = assemble_statements(universe, lines, prices, destination)
    numbered = _with_position(
        reports.repartition("ticker").sortWithinPartitions(*origin_cols)
    )
    _publish_new_messages(
        topic, build_outgoing_messages(numbered, "position", origin_cols)
    )


def publish_csv_lines(lines: DataFrame, topic: Topic, destination: str) -> None:
    """Publish valid CSV lines in order and write rejected lines to ``destination/quarantine``."""
    is_accepted = F.col("reason").isNull()
    parsed = parse_lines(data_lines(lines).orderBy(*_LINE_KEY))
    rejected_text = F.when(~is_accepted, F.col("line_text"))
    numbered = _with_position(parsed.withColumn("line_text", rejected_text))
    overwrite_table(get_rejected_lines(numbered), f"{destination}/quarantine")
    _publish_new_messages(
        topic,
        build_outgoing_messages(numbered.filter(is_accepted), "position", _LINE_KEY),
    )


def publish_json_lines(lines: DataFrame, topic: Topic) -> None:
    """Publish numbered JSON lines unchanged and in order. Consumers quarantine invalid lines."""
    numbered = _with_position(
        lines.orderBy(*_LINE_KEY).withColumnRenamed("line_text", "value")
    )
    _publish_new_messages(
        topic,
        build_outgoing_messages(
            decode(numbered, COMPANY_YEAR), "position", _LINE_KEY, text="value"
        ),
    )


def _publish_new_messages(topic: Topic, messages: DataFrame) -> None:
    """Publish messages that are new or have changed.

    For messages already on the topic, only origins and digests are shuffled.
    """
    published = topic.published(messages.sparkSession)
    if published is not None:
        digest = F.md5("value")
        latest_digests = published.groupBy("origin").agg(F.max_by(digest, "msg_offset"))
        join_keys = ["origin", "digest"]
        messages = messages.withColumn("digest", digest)
        messages = materialize(
            messages.join(latest_digests.toDF(*join_keys), join_keys, "left_anti")
        )
        if messages.isEmpty():
            return
    topic.publish(messages)


def _with_position(sorted_df: DataFrame) -> DataFrame:
    """Add an increasing ``position`` to sorted rows, materialized so it is stable across reads."""
    return materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
