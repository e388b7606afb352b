"""Tests that each pipeline stage removes injected bad data and passes the rest downstream."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from keelwatch.llm.tables import CORPUS_SCHEMAS, read_corpus
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    leaving_no_shuffle_files,
)
from tests.llm.corpus import FOOTER, EDGE_CASE_TEXTS, documents, odd_corpus, prose

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "digest",
    "n_dropped_lines",
    "component_id",
    "n_hit",
    "token_ids",
)


def test_each_stage_removes_expected_documents(
    spark, library, odd_corpus_dir, tmp_path, monkeypatch
):
    encoded_rows = corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path)).collect()
    schema = read_corpus(spark, odd_corpus_dir, "documents").schema
    texts = {doc_id: text for doc_id, text, *_ in odd_corpus()["documents"]}
    removed_by_stage = {
        "toxicity": set(range(120, 180)),
        "line_dedup": {185},
        "near_duplicates": {181, 182, 183},
        "decontamination": {184},
    }
    for name, removed_ids in removed_by_stage.items():
        texts = {n: text for n, text in texts.items() if n not in removed_ids}
        if name == "line_dedup":
            texts = {
                n: text and text.removesuffix(f"\n{FOOTER}")
                for n, text in texts.items()
            }
        stage_df = spark.read.parquet(str(tmp_path / name))
        rows = stage_df.collect()
        assert stage_df.schema == schema and len(rows) == len(texts)
        assert {row.doc_id: row.text for row in rows} == texts
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert {row.doc_id: row.token_ids for row in encoded_rows} == {
        n: library.encode(text or "", add_special_tokens=False).ids
        for n, text in texts.items()
    }

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path)).count() == len(
        texts
    )


@pytest.mark.parametrize("name", STAGES)
def test_handles_edge_cases_and_conflicting_columns(
    spark, odd_corpus_dir, side_by_side, name
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose("very long", 20_000)]),
        (None, "no id"),
        (3, "one"),
    ]

    def check(name):
        docs = create_df(spark, CORPUS_SCHEMAS["documents"], rows)
        docs = docs.select(
            "*", *(F.lit("mine").alias(column) for column in CONFLICTING_COLUMNS)
        )
        result = STAGES[name](spark, docs, odd_corpus_dir).collect()
        assert len(result) == len(rows) - (name == "near_duplicates")
        if name != "bpe_encoding":
            assert set(result) == set(docs.collect())

    side_by_side(check)


def test_drops_boilerplate_from_texts_sharing_only_vocabulary(spark):
    words = prose("vocabulary", 200).split()
    texts = [" ".join(random.Random(n).sample(words, len(words))) for n in range(12)]
    docs = documents(spark, [f"{text}\n{FOOTER}" for text in texts])
    cleaned_df = STAGES["line_dedup"](
        spark, docs.withColumn("n_chars", F.length("text")), ""
    )
    assert_same_rows(cleaned_df, [(n, text, len(text)) for n, text in enumerate(texts)])


def test_texts_sharing_only_boilerplate_count_as_distinct(spark):
    boilerplate = prose("terms", 400)
    texts = [prose(n, 10 if n < 12 else 300) for n in range(24)]
    raw_texts = [
        f"{text}\n{boilerplate}" + f"\n{FOOTER}" * (n < 12)
        for n, text in enumerate(texts)
    ]
    docs = documents(spark, raw_texts).withColumn("n_chars", F.length("text"))
    cleaned_df = STAGES["line_dedup"](spark, docs, "")
    assert_same_rows(cleaned_df, [(n, text, len(text)) for n, text in enumerate(texts)])


def test_line_dedup_keeps_near_duplicates_without_udfs_or_leaked_shuffle_files(
    spark, monkeypatch
):
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", record_plan_and_checkpoint)
    texts = [f"{prose('crowd', 200)}\n{prose(f'ending {n}', 4)}" for n in range(20)]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text"))
    with leaving_no_shuffle_files(spark):
        cleaned_df = STAGES["line_dedup"](spark, docs, "")
    assert_same_rows(cleaned_df, [(n, text, len(text)) for n, text in enumerate(texts)])
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_executed_plan(cleaned_df)])
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
