"""Tests for token file round trips, compression and corruption detection."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from keelwatch.llm.token_files import read_token_files, write_token_files
from tests.helpers import create_session
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

RNG = np.random.default_rng(0)
SEQUENCES = {
    "empty": np.zeros(0, int),
    "constant": np.full(100_000, 7),
    "uniform": RNG.integers(0, MAX_VOCABULARY, 30_001),
    "surprises": np.where(RNG.random(100_000) < 0.001, MAX_VOCABULARY - 1, 0),
}


def bits_per_id(ids):
    return 8 * len(encode_block(ids, 1000)) / len(ids)


@pytest.mark.parametrize("name", SEQUENCES)
def test_edge_case_blocks_round_trip(name):
    ids = SEQUENCES[name]
    assert np.array_equal(decode_block(encode_block(ids, MAX_VOCABULARY)), ids)


@settings(deadline=None, derandomize=True, max_examples=25)
@given(st.lists(st.integers(0, 4), max_size=40), st.integers(1, 40))
def test_arbitrary_blocks_round_trip(pattern, repeats):
    ids = np.array(pattern * repeats, np.int32)
    assert np.array_equal(decode_block(encode_block(ids, 5)), ids)


def test_each_context_order_improves_compression():
    skewed_ids = RNG.integers(0, 4, 200_000)
    # These periods put the coder's lanes out of phase, so each can learn from the others' contexts.
    first_order_ids = np.tile(RNG.permutation(251), 800)
    second_order_ids = np.tile(
        [n for a in range(15) for b in range(15, 30) for n in (a, b)], 450
    )
    assert bits_per_id(skewed_ids) < 2.5
    assert bits_per_id(first_order_ids) < 0.5
    assert bits_per_id(second_order_ids) < 0.5


def test_detects_corruption_at_any_byte():
    block = encode_block(RNG.integers(0, 100, 300), 100)
    bit_flipped = [
        block[:n] + bytes([block[n] ^ 1]) + block[n + 1 :] for n in range(len(block))
    ]
    for corrupted in [*bit_flipped, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted)


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="outside"):
        encode_block(np.array([5]), 5)


def test_documents_round_trip_in_order_across_blocks_and_files(
    spark, tokenizer, library, tmp_path
):
    session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [(50 - n, prose(n, 3 * n)) for n in range(60)] + [
        (None, "no id"),
        (70, prose(0, 9000)),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, start=60)] * 2
    docs = documents(session, rows, "origin")
    write_token_files(docs, str(tmp_path), tokenizer, 2, block_ids=900)
    assert len(list(tmp_path.glob("blocks/*.parquet"))) > 1

    stored = read_token_files(session, str(tmp_path)).orderBy("start").collect()
    start = 0
    sorted_rows = sorted(rows, key=lambda row: -99 if row[0] is None else row[0])
    for actual, (doc_id, text) in zip(stored, sorted_rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert actual == (doc_id, start, ids)
        start += len(ids)


def test_reading_corrupted_file_raises(spark, tokenizer, tmp_path):
    write_token_files(documents(spark, ["some text"]), str(tmp_path), tokenizer, 2)
    for path in tmp_path.glob("blocks/*.parquet"):
        table = pq.read_table(path)
        # Drop the last byte of each block to simulate corruption.
        truncated = pa.array(
            [block[:-1] for block in table["block"].to_pylist()], pa.binary()
        )
        pq.write_table(
            table.drop_columns("block").append_column("block", truncated), path
        )
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="the block is damaged"):
        read_token_files(spark, str(tmp_path)).collect()
