"""Convert threads with quoted replies into chats by linking each quotation to its source message.

Messages are split into passages by quote level, the number of leading ``>`` markers on a line. The
passages are normalised and hashed, and quoted passages are joined to the first message containing
them unquoted. This assigns each message a parent, and a depth-first traversal of the reply tree
orders replies after their parents. No stage collects a whole conversation in a single task.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.batches import prepare_workers, valid_text
from keelwatch.operators.lookup import join_lookup, null_safe_join
from keelwatch.operators.numbering import with_row_index
from keelwatch.session import materialize

MIN_PASSAGE_CHARS = 12
MAX_CHAT_MESSAGES = 256

# ChatML template for a single message, with placeholders for the role and text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = re.compile(r"(?:[ \t]{0,3}>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_CODE_FENCE = "```"
_SENTENCE_END = re.compile(r"[.!?]\s")
_WORD = re.compile(r"\w+")

_MESSAGE_KEY = ["conv_id", "turn", "digest"]


def link_quotations(
    messages: DataFrame, min_chars: int = MIN_PASSAGE_CHARS
) -> DataFrame:
    """Strip quotes from messages and add ``position``, ``reply_to`` and ``linked``.

    A message's parent is the earlier message in its conversation that contributes the most text to
    its outermost matching quote level; ties go to the later message. Lines and sentences of at least
    ``min_chars`` characters are matched ignoring case, punctuation and wrapping. If a message quotes
    nothing, its parent is inferred from nested quotes in later messages. ``linked`` is true in both
    cases. Otherwise the parent defaults to the previous message. ``reply_to`` is the parent's turn.

    ``position`` is the zero-based preorder index in the reply tree: each message is followed by its
    replies and their subtrees, earliest first. Quoted lines and attribution lines ("Ann wrote:") are
    removed from ``text`` whether or not their source was found. Fenced code is never a quote.

    Null text is treated as empty, and texts are never truncated. Null turns sort first, and null
    conversation ids form one conversation. Rows are deduplicated, and distinct messages in the same
    turn are ordered by hash. Other columns are ignored, and empty input produces empty output.
    """

    @F.udf("array<struct<level int, hash bigint, chars int>>", useArrow=True)
    def extract_passages(text: str) -> list[tuple[int, int, int]]:
        return list(_hash_passages(text, min_chars))

    prepare_workers(messages.sparkSession)
    messages_df = messages.select("conv_id", "turn", "role", valid_text().alias("text"))
    messages_df = messages_df.withColumn("digest", F.md5(F.to_json(F.struct("*"))))
    parsed = messages_df.select(
        *_MESSAGE_KEY, extract_passages("text").alias("passages")
    ).dropDuplicates(["digest"])
    indexed_messages = with_row_index(parsed, _MESSAGE_KEY, "seq")

    roots = indexed_messages.groupBy("conv_id").agg(F.min("seq").alias("root"))
    tree = join_lookup(indexed_messages.drop("passages"), roots, ["conv_id"])
    tree = tree.join(_find_quoted_parents(indexed_messages), "seq", "left")
    previous_seq = F.when(F.col("seq") > F.col("root"), F.col("seq") - 1)
    link_columns = {
        "linked": F.col("parent").isNotNull(),
        "parent": F.coalesce("parent", previous_seq),
    }
    tree = materialize(tree.withColumns(link_columns))

    parents = tree.select(F.col("seq").alias("parent"), F.col("turn").alias("reply_to"))
    replies = tree.select("seq", "parent").join(parents, "parent").drop("parent")
    position = F.coalesce("position", F.col("seq") - F.col("root")).alias("position")
    positions = tree.join(replies, "seq", "left").join(
        _compute_reply_order(tree), "seq", "left"
    )
    positions = positions.select("digest", position, "reply_to", "linked")

    text = F.udf(without_quotes, useArrow=True)("text").alias("text")
    joined = messages_df.dropDuplicates(["digest"]).join(positions, "digest")
    return joined.select(
        "conv_id", "position", "turn", "role", "reply_to", "linked", text
    )


def format_chats(
    linked_messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    max_messages: int = MAX_CHAT_MESSAGES,
) -> DataFrame:
    """Render the output of ``link_quotations`` as chats, in reply order.

    Conversations longer than ``max_messages`` are split into parts. Returns one row per ``conv_id``
    and ``part``, with ``n_messages``, ``n_linked``, the reordered ``turns``, and the ``text`` of all
    messages formatted with ``template``. A null role is rendered as "unknown".
    """
    formatted = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    part = F.floor(F.col("position") / max_messages).alias("part")
    message = F.struct("position", "turn", formatted.alias("framed"))
    chats = linked_messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if("linked").alias("n_linked"),
        F.sort_array(F.collect_list(message)).alias("messages"),
    )
    output_columns = {
        "turns": F.col("messages.turn"),
        "text": F.array_join("messages.framed", ""),
    }
    return chats.withColumns(output_columns).drop("messages")


def without_quotes(text: str) -> str:
    """Remove quotes and attribution lines, avoiding a doubled blank line where a quote was removed."""
    output_lines = []
    for is_quote, group in groupby(_parse_quote_levels(text), lambda line: line[0] > 0):
        if not is_quote:
            unquoted = [line for _, line in group]
            skip_leading_blank = not output_lines or not output_lines[-1].strip()
            output_lines += (
                unquoted[1:]
                if skip_leading_blank and not unquoted[0].strip()
                else unquoted
            )
    return "\n".join(output_lines).rstrip()


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, omitting attribution lines."""
    lines = []
    in_code = False
    last_nonblank_index = None
    for line in text.split("\n"):
        quote_prefix = "" if in_code else _QUOTE_MARKS.match(line)[0]
        level = quote_prefix.count(">")
        content = line[len(quote_prefix) :]
        in_code ^= not level and content.lstrip().startswith(_CODE_FENCE)
        if content.strip():
            if last_nonblank_index is not None:
                previous_level, previous_content = lines[last_nonblank_index]
                if previous_level < level and _ATTRIBUTION.search(previous_content):
                    del lines[last_nonblank_index:]
            last_nonblank_index = len(lines)
        lines.append((level, content))
    return lines


def _hash_passages(text: str, min_chars: int) -> Iterator[tuple[int, int, int]]:
    """Yield the quote level, hash and length of each distinct normalised line and sentence.

    Lines still match when a quote truncates a paragraph, and sentences still match when it is rewrapped.
    """
    passages = set()
    for (level, _), group in groupby(
        _parse_quote_levels(text), lambda x: (x[0], not x[1].strip())
    ):
        lines = [line.casefold() for _, line in group]
        for passage in {*lines, *_SENTENCE_END.split(" ".join(lines))}:
            passages.add((level, " ".join(_WORD.findall(passage))))
    for level, passage in sorted(passages):
        if len(passage) >= min_chars:
            yield level, xxhash.xxh3_64_intdigest(passage.encode()) >> 1, len(passage)


def _find_quoted_parents(indexed_messages: DataFrame) -> DataFrame:
    """Return the ``parent`` of each message ``seq`` that a quotation links to an earlier message."""
    passages = indexed_messages.select("conv_id", "seq", F.inline("passages"))
    is_unquoted = F.col("level") == 0
    sources = (
        passages.filter(is_unquoted)
        .groupBy("conv_id", "hash")
        .agg(F.min("seq").alias("source"))
    )
    matches = null_safe_join(
        passages.filter(~is_unquoted), sources, ["conv_id", "hash"]
    )
    valid_matches = matches.filter(F.col("source") < F.col("seq")).repartition("seq")
    ancestor_chains = (
        valid_matches.groupBy("seq", "level", "source")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("seq", "level")
        .agg(F.max_by("source", F.struct("chars", "source")).alias("source"))
        .groupBy("seq")
        .agg(
            F.sort_array(F.collect_list(F.struct("level", "source"))).source.alias(
                "chain"
            )
        )
    )
    # Successive quote levels identify successive ancestors. Prefer the least deeply nested match.
    edges = ancestor_chains.select(
        "*", F.posexplode("chain").alias("nesting", "parent")
    )
    child = F.coalesce(F.get("chain", F.col("nesting") - 1), "seq").alias("seq")
    edges = edges.select(child, "parent", "nesting").filter(
        F.col("parent") < F.col("seq")
    )
    best_parent = F.min_by("parent", F.struct("nesting", -F.col("parent")))
    return edges.groupBy("seq").agg(best_parent.alias("parent"))


def _compute_reply_order(tree: DataFrame) -> DataFrame:
    """Compute the preorder ``position`` of each ``seq`` in conversations with branching replies.

    An Euler tour enters and exits each message once, and a message's position is the number of
    entry steps before its own. Each step points to its predecessor, so pointer jumping can count
    the entries in O(log n) joins, where n is the length of the longest conversation.
    """
    has_branches = F.bool_or(F.col("parent") != F.col("seq") - 1).alias("branches")
    tree_stats = tree.groupBy("root").agg(
        (2 * F.count("*")).alias("walk_length"), has_branches
    )
    nodes = tree.select("root", "seq", "parent")
    nodes = materialize(
        join_lookup(nodes, tree_stats.filter("branches").drop("branches"), ["root"])
    )
    max_tour_length = nodes.agg(F.max("walk_length")).first()[0] or 0

    steps, jump_distance = _build_euler_tour(nodes), 1
    finished = [steps.limit(0)]
    while jump_distance < max_tour_length:
        steps = materialize(_jump_pointers(steps))
        jump_distance = 2 * jump_distance
        is_done = F.col("walk_length") <= jump_distance
        finished.append(steps.filter(is_done))
        steps = steps.filter(~is_done)
    entry_steps = reduce(DataFrame.union, finished).filter(F.col("step") % 2 == 0)
    return entry_steps.select(F.shiftright("step", 1), F.col("entries") - 1).toDF(
        "seq", "position"
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, doubling each pointer's distance and summing entry counts."""
    predecessors = steps.select("step", "before", "entries").toDF(
        "target", "further", "more"
    )
    # Give steps with no predecessor a unique join key that never matches. Null keys would all
    # shuffle to one partition and cause skew.
    keyed_steps = steps.withColumn("target", F.coalesce("before", -1 - F.col("step")))
    entry_count = (F.col("entries") + F.zeroifnull("more")).alias("entries")
    joined = keyed_steps.join(predecessors, "target", "left")
    return joined.select(
        "step", F.col("further").alias("before"), entry_count, "walk_length"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list, with each step's predecessor in ``before``.

    Step ``2 * seq`` enters a message and step ``2 * seq + 1`` exits it.
    """
    children = with_row_index(
        nodes.select("parent", "seq").dropna(), ["parent", "seq"], "rank"
    )
    previous_siblings = children.select("parent", F.col("rank") + 1, "seq").toDF(
        "parent", "rank", "elder"
    )
    previous_siblings = children.join(previous_siblings, ["parent", "rank"]).select(
        "seq", "elder"
    )
    last_children = children.groupBy("parent").agg(F.max("seq")).toDF("seq", "youngest")

    def build_step(
        step_id, exited_node_col: str, entered_node_col: str, n_entries: int
    ):
        predecessor = F.coalesce(
            2 * F.col(exited_node_col) + 1, 2 * F.col(entered_node_col)
        )
        entry_count = F.lit(n_entries).cast("bigint")
        return F.struct(
            step_id.alias("step"),
            predecessor.alias("before"),
            entry_count.alias("entries"),
        )

    entry_step = build_step(2 * F.col("seq"), "elder", "parent", 1)
    exit_step = build_step(2 * F.col("seq") + 1, "youngest", "seq", 0)
    joined = nodes.join(previous_siblings, "seq", "left").join(
        last_children, "seq", "left"
    )
    return materialize(
        joined.select(F.inline(F.array(entry_step, exit_step)), "walk_length")
    )
