"""Jobs produce correct results when all shuffle output and cached blocks are lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from keelwatch.plans.catalog import QUERIES
from tests.helpers import assert_matches_sql, get_reference_sql


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks on the local session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_simulated_executor_loss_forces_recomputation(spark):
    read_count = spark.sparkContext.accumulator(0)
    rdd = (
        spark.sparkContext.parallelize([1], 1)
        .map(lambda n: read_count.add(n))
        .repartition(2)
        .cache()
    )
    rdd.count()
    simulate_executor_loss(spark)
    rdd.count()
    rdd.unpersist()
    assert read_count.value == 2


@pytest.mark.parametrize(
    "name",
    [
        "publish_csv_reports",
        "build_training_set",
        "compact_report_ledger",
        "live_leaderboard_corrections",
    ],
)
def test_recovers_from_executor_loss_after_each_write_or_checkpoint(
    spark, odd_dir, monkeypatch, name
):
    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    for cls, method_name in ((DataFrameWriter, "parquet"), (DataFrame, "checkpoint")):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, get_reference_sql(name))
