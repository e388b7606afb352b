"""The toxicity model learns to locate toxic sentences from document labels. Insults are synthetic."""

import math

import pytest

from keelwatch.llm.queries import toxicity_scores
from keelwatch.llm.tables import read_corpus
from keelwatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    odd_corpus,
    prose,
    write_corpus,
)

TOY_MODEL = ToxicityModel(bias=-9.0, weights={"rude": 9.0, "vile-": 30.0})


def read_documents_and_labels(spark, corpus_dir):
    return [read_corpus(spark, corpus_dir, name) for name in ("documents", "labels")]


def test_sentence_scores_combine_by_noisy_or(spark):
    texts = [
        "Fine. So RUDE, rude!",
        "Rude. Rude\nrude",
        "é “Vilest” x.y",
        prose(0, 50_000),
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS], "score")
    rows = sorted(score_toxicity(docs, TOY_MODEL, offending_from=0.4).collect())
    assert [row.score for row in rows] == pytest.approx([0.5, 0.875, 1] + [0] * 7)
    flagged = [
        row.text[span.start : span.end] for row in rows for span in row.offending
    ]
    assert flagged == ["So RUDE, rude", "Rude", "Rude", "rude", "é “Vilest” x.y"]


def test_learns_toxic_spans_from_document_labels(spark, odd_corpus_dir):
    model = train_toxicity(*read_documents_and_labels(spark, odd_corpus_dir))
    texts = [f"{prose(word, 5000)}. You {word}! {prose(1, 50)}" for word in INSULTS]
    for row in score_toxicity(
        documents(spark, [*texts, prose(2, 5000)]), model
    ).collect():
        flagged = [row.text[span.start : span.end] for span in row.offending]
        assert flagged == [
            f"You {word}" for word in INSULTS[row.doc_id : row.doc_id + 1]
        ]
        assert (row.score >= 0.7) == bool(flagged)


def test_training_sample_is_bounded_and_ignores_partitioning_and_duplicates(
    spark, odd_corpus_dir
):
    docs, labels = read_documents_and_labels(spark, odd_corpus_dir)
    model = train_toxicity(docs, labels, sample_documents=80)
    assert model.weights and math.isfinite(model.bias)
    assert model == train_toxicity(
        docs.union(docs).repartition(5), labels.union(labels), 80
    )
    assert not train_toxicity(docs, labels, sample_bytes=10).weights


def test_held_out_precision_and_recall(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scored = toxicity_scores(spark, corpus_dir).filter("held_out")
    rows = scored.join(read_corpus(spark, corpus_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus_dir, tmp_path):
    scores = toxicity_scores(spark, odd_corpus_dir).drop("offending").collect()
    held_out = {row.doc_id for row in scores if row.held_out}
    corpus = odd_corpus()
    corpus["labels"] = [
        (n, q, 1 if n in held_out else toxic) for n, q, toxic in corpus["labels"]
    ]
    relabelled = toxicity_scores(spark, write_corpus(tmp_path, **corpus))
    assert_same_rows(relabelled.drop("offending"), scores)


@pytest.mark.parametrize(
    "labels", [[(0, 1), (1, 1)], [(0, 1), (3, 0), (4, None), (None, 1)]]
)
def test_uninformative_labels_drop_no_documents(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = train_toxicity(docs, create_df(spark, "doc_id bigint, toxic int", labels))
    assert drop_toxic(docs, model).count() == len(EDGE_CASE_TEXTS)


def test_drop_toxic_preserves_non_toxic_documents(spark):
    rows = [(1, "vile"), (1, "vile"), (None, "kind"), (None, "kind"), (2, None)]
    non_toxic = drop_toxic(documents(spark, rows, "score", "row"), TOY_MODEL)
    assert_same_rows(non_toxic, [(*row, "mine", "mine") for row in rows[2:]])
