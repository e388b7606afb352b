"""Multi-step pipelines on small tables must run few jobs and tasks, as Spark tracks each in memory."""

import uuid
from contextlib import contextmanager

from pyspark.sql import functions as F

from corpus_pipeline import strip_boilerplate
from keelwatch.llm.components import connected_components
from tests.helpers import assert_same_rows, create_df, create_session
from tests.llm.corpus import FOOTER, documents, prose


@contextmanager
def at_most_jobs(spark, limit):
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_count = len(sc.statusTracker().getJobIdsForGroup(group_id))
    assert 0 < job_count <= limit


def test_line_dedup_rechecks_groups_within_job_limit(spark):
    terms = prose("terms", 400)
    texts = [prose(n, 10 if n < 12 else 300) for n in range(24)]
    with_boilerplate = [
        f"{text}\n{terms}" + f"\n{FOOTER}" * (n < 12) for n, text in enumerate(texts)
    ]
    near_duplicates = [
        f"{prose('crowd', 200)}\n{prose(f'ending {n}', 4)}" for n in range(20)
    ]
    docs = documents(spark, with_boilerplate + near_duplicates).withColumn(
        "n_chars", F.length("text")
    )
    with at_most_jobs(spark, 280):
        cleaned = strip_boilerplate(spark, docs, "")
    assert_same_rows(
        cleaned,
        [(n, text, len(text)) for n, text in enumerate(texts + near_duplicates)],
    )


def test_small_graph_partition_count_does_not_exceed_default_parallelism(spark):
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    edges = [(1, 2), (2, 1), (2, 3), (2, 3), (4, 4), (5, None), (7, 6)]
    components = connected_components(
        create_df(create_session(spark, settings), "a long, b long", edges)
    )
    assert_same_rows(components, [(2, 1), (3, 1), (7, 6)])
    assert components.rdd.getNumPartitions() <= cores
