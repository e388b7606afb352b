"""Tests for benchmark contamination detection against a brute-force n-gram search."""

import pytest

from keelwatch.llm.decontamination import (
    AUTOMATON_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, get_executed_plan, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    contamination_by_brute_force,
    documents,
    prose,
)

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 250])
def test_hits_match_brute_force_with_one_or_multiple_automata(spark, automaton_bytes):
    words = prose("item", 60).split(" ")
    items = [
        (10, " ".join(words[:30])),
        (9, " ".join(words[25:])),
        (3, "One"),
        (None, "we'll"),
    ]
    items += [(9, "ß İ"), (9, "ß İ"), (4, None), (5, "?!")]
    texts = [
        " ".join(words),
        " ".join(words[:9]),
        " ".join(words[9:18]),
        ",\n".join(words[3:13]),
    ]
    texts += [
        f"{prose(1, 20_000)} {' '.join(words[40:])} x ONE",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, "spans", "digest", "row")
    result_df = find_contamination(
        docs, create_df(spark, ITEM_SCHEMA, items), automaton_bytes=automaton_bytes
    )

    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        hit_positions = {
            n for span in row.spans for n in range(span.first_word, span.end_word)
        }
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == contamination_by_brute_force(row.text, items)
        assert (row.n_hit, row.digest, row.row) == (len(hit_positions), "mine", "mine")
        assert len(row.spans) == len(
            [n for n in hit_positions if n - 1 not in hit_positions]
        )


def test_span_offsets_refer_to_original_text(spark):
    benchmark_df = create_df(
        spark, "item_id string, q string, a string", [("x", "is it blue", "yes é")]
    )
    docs = documents(
        spark, ["漢字 🙂: IS it -- Blue? Hm. Yes, é!", "is it", "blue yes"]
    ).coalesce(1)
    result_df = find_contamination(docs, benchmark_df, fields=["q", "a"])
    matched_texts = [
        row.text[span.start : span.end]
        for row in result_df.collect()
        for span in row.spans
    ]
    assert matched_texts == ["IS it -- Blue", "Yes, é"]


def test_preserves_clean_documents_and_evaluates_udf_once(spark):
    rows = [(1, "a leak"), (1, "a leak"), (None, "clean"), (None, "clean"), (2, None)]
    cleaned_df = drop_contaminated(
        documents(spark, rows, "n_hit"), create_df(spark, ITEM_SCHEMA, [(1, "Leak")])
    )
    assert_same_rows(cleaned_df, [(*row, "mine") for row in rows[2:]])
    assert get_executed_plan(cleaned_df).count("ArrowEvalPython") == 1


def test_empty_benchmark_matches_nothing(spark):
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_TEXTS), create_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 6
    )
