"""Tests for linking quotes to their sources and threading replies. All messages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from keelwatch.llm.quotations import format_chats, link_quotations, without_quotes
from keelwatch.llm.tables import CORPUS_SCHEMAS
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import prose


def messages(spark, rows):
    return create_df(spark, CORPUS_SCHEMAS["conversations"], rows).withColumn(
        "seq", F.lit("mine")
    )


@pytest.mark.parametrize(
    ("text", "own"),
    [
        ("On Monday, Ann wrote:\n\n> > old\n> new\n\nReply.", "Reply."),
        ("First.\n\n> quote\n\nSecond.\n> more", "First.\n\nSecond."),
        ("She said:\nnothing", "She said:\nnothing"),
        ("```\n>>> 1 > 0\n```\n> quote", "```\n>>> 1 > 0\n```"),
        ("> only a quote", ""),
        ("", ""),
    ],
)
def test_strips_quoted_lines(text, own):
    assert without_quotes(text) == own


def test_links_wrapped_partial_and_nested_quotes_to_source_messages(spark):
    texts = [
        "Where should we meet on Friday? I can do any time after noon.",
        "Does anyone have a spare projector cable?",
        "The library has a quiet room.",
        "Bob wrote:\n> Ann wrote:\n> > where should we\n> > meet on FRIDAY\n> The library has a"
        " quiet room.\n\nGood idea.",
        "> Does anyone have a spare projector cable?\nI do.",
        "> Words that nobody here has ever written.\nWho said that?",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [(2, 0, "user", "Hello."), (2, 1, "user", texts[4])]
    linked_df = link_quotations(messages(spark, rows)).drop("role")
    assert_same_rows(
        linked_df,
        [
            (1, 0, 0, None, False, texts[0]),
            (1, 1, 1, 0, False, texts[1]),
            (1, 2, 4, 1, True, "I do."),
            (1, 3, 5, 4, False, "Who said that?"),
            (1, 4, 2, 0, True, texts[2]),
            (1, 5, 3, 2, True, "Good idea."),
            (2, 0, 0, None, False, "Hello."),
            (2, 1, 1, 0, False, "I do."),
        ],
    )


def test_reply_order_matches_depth_first_traversal(cramped):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 4, 60]):
        parents = [
            None,
            *(rng.choice([0, n - 1, rng.randrange(n)]) for n in range(1, size)),
        ]
        for turn, parent in enumerate(parents):
            quote = "" if parent is None else f"> {prose(parent, 12)}\n"
            rows.append((conv_id, turn, "user", quote + prose(turn, 12)))
        stack = [0]
        for position in range(size):
            turn = stack.pop()
            expected.append((conv_id, position, turn, parents[turn]))
            stack += [n for n in reversed(range(size)) if parents[n] == turn]
    linked_df = link_quotations(messages(cramped, rows))
    assert_same_rows(
        linked_df.select("conv_id", "position", "turn", "reply_to"), expected
    )


def test_format_chats_handles_edge_cases_and_respects_max_messages(spark):
    long_text = prose(0, 20_000)
    rows = [
        (None, None, None, None),
        (None, 1, "user", long_text),
        (None, 2, "bot", ""),
    ] * 2
    rows += [(1, 0, "user", "tie"), (1, 0, "user", "tie "), (2, 0, "user", "100%s")]
    chats_df = format_chats(
        link_quotations(messages(spark, rows)), "%s: %s;", max_messages=2
    )
    assert_same_rows(
        chats_df,
        [
            (None, 0, 2, 0, [None, 1], f"unknown: ;user: {long_text};"),
            (None, 1, 1, 0, [2], "bot: ;"),
            (1, 0, 2, 0, [0, 0], "user: tie;user: tie;"),
            (2, 0, 1, 0, [0], "user: 100%s;"),
        ],
    )
