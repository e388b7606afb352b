"""Assign records to weighted shards by rendezvous hashing, using only built-in functions.

Each record goes to the shard with the highest hash score for its key. For a given seed, a score
depends only on the key, shard and weight, so adding a shard moves records only into that shard,
and removing one moves only its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm.batches import stashed_column_names, restore_columns, stash_columns
from keelwatch.operators.lookup import join_lookup

_HASH_BITS = 52

# Several runs (hash buckets) per task let range partitioning produce balanced partitions.
_RUNS_PER_TASK = 16


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the key's shard index. Shard ``i`` gets a share proportional to ``weights[i]``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    7 and "7" map to the same shard. Null is a valid key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        key_hash = F.xxhash64(F.lit(seed), key.cast("string"), shard)
        uniform = (
            F.shiftrightunsigned(key_hash, 64 - _HASH_BITS) + 0.5
        ) / 2.0**_HASH_BITS
        return F.struct((-weight / F.log(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    ).shard


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive zero-based index within its shard.

    Slots are ordered by a hash of the whole row, giving a pseudorandom order that is reproducible
    on any cluster. Each shard is split into runs (hash buckets) that are numbered in parallel, each
    offset by the row count of the preceding runs. ``df`` is counted, sampled and shuffled once.

    Existing columns with the same names are replaced. Rows with equal or null keys share a shard
    but are spread across tasks, and duplicate rows get adjacent slots. Other columns may hold any
    value, including nulls and very long texts. Empty input produces empty output.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_bits = math.ceil(_RUNS_PER_TASK * n_partitions / len(weights)).bit_length()
    columns = map(F.col, stashed_column_names(df))
    hash_inputs = (
        part for column in columns for part in (column.isNull(), column.cast("string"))
    )
    sharded = stash_columns(df, key).select(
        *stashed_column_names(df),
        shard_for_key(F.col(key), weights, seed).alias("shard"),
        F.xxhash64(F.lit(seed), *hash_inputs).alias("order"),
    )
    sharded = sharded.withColumn("run", F.shiftright("order", 64 - run_bits))

    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col(
        "count"
    )
    run_offsets = (
        sharded.groupBy("shard", "run")
        .count()
        .select("shard", "run", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("order")
    )
    with_offsets = join_lookup(sharded, run_offsets, ["shard", "run"], skewed=False)
    with_offsets = with_offsets.repartitionByRange("shard", "run")
    return restore_columns(
        with_offsets, df, shard=F.col("shard"), slot=F.col("start") + row_number - 1
    )


def write_shards(
    df: DataFrame,
    path: str,
    weights: Sequence[float],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet partitioned by ``shard``, and read it back.

    A shard has several files, each with consecutive slots. ``path`` must not exist yet.
    """
    assigned = assign_shards(df, weights, key, seed)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(assigned.schema).parquet(path)
