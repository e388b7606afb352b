"""Rendezvous hashing distributes records by weight and minimizes reassignment."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelwatch.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.helpers import assert_same_rows, get_executed_plan, create_session
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def shards(spark, *weight_configs):
    columns = [shard_for_key(F.col("id"), weights) for weights in weight_configs]
    return spark.range(20_000).select(*columns).collect()


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(shard for (shard,) in shards(spark, [1, 2, 0, 5]))
    assert [counts[n] for n in range(4)] == pytest.approx(
        [2500, 5000, 0, 12_500], abs=200
    )


def test_resharding_only_moves_records_of_added_or_removed_shard(spark):
    assignments = shards(spark, [1] * 9, [1] * 10, [0] + [1] * 8)
    moved = [after_add for before, after_add, _ in assignments if before != after_add]
    assert set(moved) == {9} and len(moved) == pytest.approx(2000, rel=0.1)
    assert all(
        (before != after_remove) == (before == 0)
        for before, _, after_remove in assignments
    )


def test_write_shards_preserves_edge_case_rows_in_contiguous_slots(either, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 20_000)]),
        *((None, str(n)) for n in range(40)),
    ] * 2
    docs = documents(either, rows, "Shard", "slot", "row", "a.b")
    docs = docs.withColumn("map", F.create_map(F.lit("k"), "doc_id"))
    stored = write_shards(docs, str(tmp_path / "shards"), [1, 1, 2]).collect()
    assert Counter(
        (row.doc_id, row.text, row.row, row["a.b"]) for row in stored
    ) == Counter((*row, "mine", "mine") for row in rows)
    assert len({row.shard for row in stored if row.doc_id is None}) == 1
    for shard, size in Counter(row.shard for row in stored).items():
        assert sorted(row.slot for row in stored if row.shard == shard) == list(
            range(size)
        )


def test_slot_assignment_is_partition_independent_and_avoids_python_udfs(spark):
    texts = [str(n) for n in range(500)]
    other_session = create_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assigned = assign_shards(documents(spark, texts), [1] * 4)
    assigned_coalesced = assign_shards(
        documents(other_session, texts).coalesce(1), [1] * 4
    )
    assert_same_rows(assigned, assigned_coalesced.collect())
    assert "Python" not in get_executed_plan(assigned)


def test_skewed_shard_is_written_by_multiple_tasks(spark, tmp_path):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    write_shards(
        documents(session, [(7, str(n)) for n in range(800)]), f"{tmp_path}/out", [1, 1]
    )
    file_slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/*/*.parquet")
    ]
    assert (
        sum(sorted(file_slots), []) == list(range(800))
        and max(map(len, file_slots)) < 200
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.col("id"), weights)
