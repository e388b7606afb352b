"""Write and read a corpus as a single stream of token ids in compressed blocks.

A dataset is a directory with two Parquet tables. ``blocks`` has one row per block, holding the bytes
encoded by ``range_coder`` and the ids and lengths of its documents. ``index`` holds the stream offset
of each block file. It is written last, so its presence marks the dataset as complete. Parquet is
the container format because Spark commits it safely on any storage, even when tasks are retried.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelwatch.llm.batches import Ragged, prepare_workers, valid_text
from keelwatch.llm.byte_bpe import ByteBpe, ids_array, ids_type
from keelwatch.llm.range_coder import CorruptBlockError, decode_block, encode_block

IDS_PER_BLOCK = 1 << 21

_BLOCKS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)
_INDEX_SCHEMA = "part int, part_start bigint, n_ids bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: ByteBpe,
    eos_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Write the token ids of each ``text``, followed by ``eos_id``, in ascending ``doc_id`` order.

    Texts are range-partitioned in a single shuffle, and each task writes one file. A block is flushed
    after the document that brings it to ``block_ids`` tokens, so a very long text produces a larger
    block. ``path`` must not already contain a dataset.

    A null or empty text produces only ``eos_id``. Null document ids sort first. Rows with duplicate
    ids are all written, ordered by text hash. Other columns are ignored, and empty input produces
    an empty dataset.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    vocab_size = max(tokenizer.vocabulary.size, eos_id + 1)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, token_ids in _pack_blocks(
            batches, broadcast_tokenizer.value, eos_id, block_ids
        ):
            block = encode_block(token_ids.values, vocab_size)
            row = (
                partition_id,
                offset,
                len(token_ids.values),
                doc_ids,
                token_ids.lengths,
                block,
            )
            yield pa.record_batch([[value] for value in row], schema=_BLOCKS_SCHEMA)
            offset += len(token_ids.values)

    # The input partition id is the last sort key, to avoid skew even with many identical rows.
    sort_keys = "doc_id", "text_hash", "origin"
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), valid_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    prepare_workers(spark)
    blocks = sorted_docs.select("doc_id", "text").mapInArrow(
        compress_partition, from_arrow_schema(_BLOCKS_SCHEMA)
    )
    write_options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    blocks.write.options(**write_options).parquet(f"{path}/blocks", compression="none")

    part_sizes = (
        _read_blocks(spark, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    )
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    part_sizes.select("part", part_start.alias("part_start"), "n_ids").write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, stream offset (``start``) and ``token_ids``.

    With ``packed``, ids are packed as little-endian 32-bit integers for data loaders, instead of a
    list. Blocks are decoded without a shuffle. Only the index, which has one row per file, is
    broadcast. A corrupt block fails the job with ``CorruptBlockError``.
    """
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .select("part", "part_start")
    )
    blocks = _read_blocks(spark, path).join(F.broadcast(index), "part")
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    prepare_workers(spark)
    return blocks.select(start, "doc_ids", "lengths", "block").mapInArrow(
        lambda batches: _decode_blocks(batches, packed),
        f"doc_id bigint, start bigint, token_ids {ids_type(packed)}",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCKS_SCHEMA)).parquet(
        f"{path}/blocks"
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, eos_id: int, block_ids: int
) -> Iterator[tuple[list[int | None], Ragged]]:
    """Tokenize the documents and yield the document ids and token ids of each block."""
    doc_ids, sequences, n_buffered = [], [], 0

    def build_block() -> tuple[list[int | None], Ragged]:
        return doc_ids, Ragged.from_lengths(
            np.concatenate(sequences), list(map(len, sequences))
        )

    for batch in batches:
        token_ids = tokenizer.encode(Ragged.from_binary(batch["text"]))
        with_eos = Ragged.from_lengths(
            np.insert(token_ids.values, token_ids.bounds[1:], eos_id),
            token_ids.lengths + 1,
        )
        for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
            doc_ids.append(doc_id)
            sequences.append(with_eos.at(i))
            n_buffered += len(sequences[-1])
            if n_buffered >= block_ids:
                yield build_block()
                doc_ids, sequences, n_buffered = [], [], 0
    if doc_ids:
        yield build_block()


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            token_ids = Ragged.from_lengths(
                decode_block(block.as_py()), lengths.values.to_numpy()
            )
            if token_ids.bounds[-1] != len(token_ids.values):
                raise CorruptBlockError(
                    "the documents' lengths do not add up to their block"
                )
            starts = start.as_py() + token_ids.bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": starts,
                    "token_ids": ids_array(token_ids, packed),
                }
            )
