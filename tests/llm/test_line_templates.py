"""Tests that lines matching recurring templates are dropped and other text is preserved."""

from keelwatch.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_templates,
)
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    FOOTER,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
)

NAMES = "ann bob cem dia eli fay gus hal ivy jon kim lee".split()
MIN_THREE_DOCS_RULES = TemplateRules(min_documents=3)


def make_templated_posts():
    return [
        f"Posted by {name} on {n} May at 10:{n}\n{prose(n, 30)}\n\n"
        f"Posted by {prose(name, 6)}\n{FOOTER}"
        for n, name in enumerate(NAMES)
    ]


def test_variable_fields_become_wildcards(spark):
    texts = [
        f"{post}\nShare this page with {name}"
        for post, name in zip(make_templated_posts(), NAMES)
    ]
    expected = ["Posted by <*> on <*> May at <*>", "Share this page with <*>", FOOTER]
    assert_same_rows(
        find_recurring_templates(documents(spark, texts)), [(t, 12) for t in expected]
    )


def test_only_recurring_templates_are_dropped(either):
    padded_footer = "\t" + FOOTER.replace(" ", "  ") + "\r"
    long_text = "\n".join([prose("long", 20_000), *[FOOTER] * 5000])
    unchanged_texts = [
        *EDGE_CASE_TEXTS,
        *[prose("copied", 20)] * 30,
        *(f"{n} {n}.5" for n in range(20)),
    ]
    texts = [*make_templated_posts(), padded_footer, long_text, *unchanged_texts]
    cleaned_df = drop_template_lines(
        documents(either, texts, "n_dropped_lines", "digest", "lines")
    )

    expected = [
        ("\n".join(post.split("\n")[1:-1]), 2) for post in make_templated_posts()
    ]
    expected += [
        ("", 1),
        (prose("long", 20_000), 5000),
        *((text, 0) for text in unchanged_texts),
    ]
    assert_same_rows(
        cleaned_df, [(n, *row, "mine", "mine") for n, row in enumerate(expected)]
    )
    assert "Python" not in get_executed_plan(cleaned_df)


def test_line_must_recur_across_distinct_texts(spark):
    rows = [
        (None, "a\nthrice\ntwice"),
        (None, "b\nthrice\ntwice\ntwice"),
        (1, "c\nthrice"),
    ] * 2
    cleaned_df = drop_template_lines(
        documents(spark, rows), MIN_THREE_DOCS_RULES
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [(None, "a\ntwice"), (None, "b\ntwice\ntwice"), (1, "c")] * 2
    )


def test_can_preserve_near_duplicate_content_while_dropping_boilerplate(spark):
    near_duplicates = [
        f"{prose('opening', 60)}\n{replace_random_words(prose('rest', 90), n, 2)}"
        for n in range(12)
    ]
    texts = [*near_duplicates, *(prose(n, 100) for n in range(12))]
    docs = documents(spark, [f"{text}\n{FOOTER}" for text in texts])
    cleaned_df = drop_template_lines(docs, TemplateRules(spare_copies_from=0.8))
    assert_same_rows(cleaned_df, [(n, text, 1) for n, text in enumerate(texts)])


def test_drops_footer_despite_large_near_duplicate_cluster(either):
    near_duplicates = [
        f"{prose('crowd', 200)}\n{prose(f'ending {n}', 4)}" for n in range(600)
    ]
    texts = [*near_duplicates, *(prose(n, 100) for n in range(24))]
    docs = documents(either, [f"{text}\n{FOOTER}" for text in texts])
    cleaned_df = drop_template_lines(docs, TemplateRules(spare_copies_from=0.8))
    assert_same_rows(cleaned_df, [(n, text, 1) for n, text in enumerate(texts)])


def test_finds_exact_duplicate_line_in_leaf_with_many_unique_lines(spark):
    texts = [f"It was {prose(n, 6)}" for n in range(200)]
    texts += [
        f"It was first published in our magazine, friends.\n{name}"
        for name in NAMES[:3]
    ]
    templates_df = find_recurring_templates(
        documents(spark, texts), MIN_THREE_DOCS_RULES
    )
    assert_same_rows(
        templates_df, [("It was first published in our magazine, friends.", 3)]
    )
