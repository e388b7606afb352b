"""Tests for the predefined queries on sample, edge-case and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from keelwatch.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql
from tests.test_executor_loss import simulate_executor_loss

# Expected leading columns of each query's output schema.
SCHEMAS = {
    "benchmark_contamination": "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    "reply_ordered_chats": "conv_id:bigint,part:bigint,n_messages:bigint,n_linked:bigint",
    "document_shards": "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,"
    "slot:bigint,grown_shard:int",
    "embedding_duplicates": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "similar_documents": "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    "document_token_counts": "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "boilerplate_free_documents": "doc_id:bigint,text:string,n_dropped_lines:int",
    "bpe_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    "stored_token_stream": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_corpus_dir):
    return str(data_root / "sf0.001") if request.param == "sample" else odd_corpus_dir


@pytest.fixture
def texts(data_dir):
    """Document texts keyed by ``doc_id``, in ascending id order."""
    return dict(
        run_sql(
            data_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
        )[1]
    )


@pytest.fixture
def ids(library, texts):
    return {
        n: library.encode(text, add_special_tokens=False).ids
        for n, text in texts.items()
    }


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(
    spark, empty_corpus_dir, side_by_side, name
):
    def check(name):
        result_df = getattr(queries, name)(spark, empty_corpus_dir)
        assert result_df.schema.simpleString().startswith(f"struct<{SCHEMAS[name]}")
        assert not result_df.collect()

    side_by_side(check)


def test_contamination_matches_reference_sql(spark, data_dir):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.BENCHMARK_CONTAMINATION)
    assert result_df.filter("contaminated").count()


def test_similar_documents_tolerates_executor_loss_after_each_checkpoint(
    spark, data_root, monkeypatch
):
    original_checkpoint = DataFrame.checkpoint
    data_dir = str(data_root / "sf0.001")

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = queries.similar_documents(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.SIMILAR_DOCUMENTS)


def test_shards_contain_all_documents(spark, data_dir, texts):
    rows = queries.document_shards(spark, data_dir).collect()
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_token_counts(spark, data_dir, texts, ids):
    expected = [
        (n, len(texts[n].encode()), len(ids[n]), len(ids[n]) > 1024) for n in ids
    ]
    assert_same_rows(
        queries.document_token_counts(spark, data_dir).drop("n_whole"), expected
    )


def test_bpe_round_trip(spark, data_dir, texts, ids):
    digests = {
        n: (sha256(np.array(ids[n], "<u4")), sha256(texts[n].encode())) for n in ids
    }
    rows = queries.bpe_round_trip(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], [(n, len(ids[n]), *digests[n]) for n in ids]
    )
    assert any(row.reused_bytes for row in rows)


def test_stored_token_stream(spark, data_dir, ids):
    sequences_with_eos = [np.array([*sequence, 2], "<u4") for sequence in ids.values()]
    lengths = [len(sequence) for sequence in sequences_with_eos]
    expected = zip(
        ids,
        accumulate(lengths, initial=0),
        lengths,
        map(zlib.crc32, sequences_with_eos),
    )
    assert_same_rows(queries.stored_token_stream(spark, data_dir), expected)
