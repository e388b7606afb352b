"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Texts are tokenised into words (runs of digits, letters and non-ASCII characters), with ASCII
letters lowercased. Every sequence of ``window`` consecutive words in a benchmark item is a pattern;
a shorter item is a single pattern. The automaton operates on words rather than characters, which
makes it six times smaller and lets matches map directly to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.batches import (
    Ragged,
    restore_columns,
    stash_columns,
    text_digest,
    valid_text,
    with_text_results,
)
from keelwatch.llm.words import (
    Words,
    ascii_lower,
    byte_to_char_offsets,
    find_words,
    group_matches_by_text,
)

WINDOW_WORDS = 10

# An automaton uses about 70 bytes of worker memory per byte of benchmark text.
AUTOMATON_BYTES = 4 * 1024 * 1024

_SPANS_TYPE = "array<struct<first_word int, end_word int, start int, end int>>"
_FINDINGS_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
_ARRAY_COLUMNS = ("spans", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with the benchmark passages found in its ``text``.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as question and answer.
    The following columns are added, replacing any existing columns of the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a match;
    - ``spans``: maximal runs of matched words, as word indices and as character offsets in the
      original text, both zero-based and end-exclusive;
    - ``item_ids``: the ids of the matching items, as sorted strings.

    Documents are scanned once with no shuffle, unless the benchmark exceeds ``automaton_bytes``.
    In that case it is split into parts, each with its own scan, and the results are joined.

    Null and empty texts have no words in either input. Long texts are never truncated. Duplicate
    documents each produce an output row, while duplicate items count once. An item with a null id
    still matches but is omitted from ``item_ids``. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    first_matcher, *other_matchers = (
        docs.sparkSession.sparkContext.broadcast(_Matcher(items, window))
        for items in _iter_benchmark_parts(benchmark, fields, automaton_bytes)
    )
    findings = _scan(docs, first_matcher)
    if other_matchers:
        findings = _merge_findings(
            findings,
            [_scan(docs.select("text"), matcher) for matcher in other_matchers],
        )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end_word - span.first_word
    )
    return findings.withColumn("n_hit", n_hit.cast("bigint"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and return the rest unchanged."""
    findings = find_contamination(stash_columns(docs, "text"), benchmark, **options)
    return restore_columns(findings.filter(F.col("n_hit") == 0), docs)


def _iter_benchmark_parts(
    benchmark: DataFrame, fields: Sequence[str], max_part_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield ``(item_id, text)`` pairs in one or more parts, loading one part at a time."""
    texts = F.explode(F.array(*map(valid_text, fields)))
    part, part_bytes = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), texts
    ).toLocalIterator():
        encoded = text.encode()
        if part and part_bytes + len(encoded) > max_part_bytes:
            yield part
            part, part_bytes = [], 0
        part.append((item_id, encoded))
        part_bytes += len(encoded) + 1
    yield part


def _scan(docs: DataFrame, matcher) -> DataFrame:
    return with_text_results(
        docs, _FINDINGS_SCHEMA, lambda texts: matcher.value.scan(texts)
    )


def _merge_findings(
    findings: DataFrame, other_findings: Sequence[DataFrame]
) -> DataFrame:
    """Merge in results from the other automata, deduplicating identical texts before the join."""
    hits = reduce(DataFrame.union, other_findings).filter(F.size("spans") > 0)
    hits_by_digest = (
        hits.select(text_digest().alias("digest"), *_ARRAY_COLUMNS)
        .distinct()
        .groupBy("digest")
        .agg(
            *(
                F.flatten(F.collect_list(name)).alias(f"more_{name}")
                for name in _ARRAY_COLUMNS
            )
        )
    )
    keyed = stash_columns(findings, "text", *_ARRAY_COLUMNS).withColumn(
        "digest", text_digest()
    )
    spans, item_ids = (
        F.sort_array(F.coalesce(F.array_union(name, f"more_{name}"), name))
        for name in _ARRAY_COLUMNS
    )
    joined = keyed.join(hits_by_digest, "digest", "left")
    return restore_columns(
        joined, findings, spans=_merge_spans(spans), item_ids=item_ids
    )


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span.first_word <= last.end_word
        return F.when(can_merge, merged).otherwise(F.array_append(acc, span))

    return F.aggregate(sorted_spans, F.array().cast(_SPANS_TYPE), merge_or_append)


def _normalised_words(texts: Ragged) -> Words:
    lowered = ascii_lower(texts)
    data = lowered.values
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    return find_words(lowered, is_letter | is_digit | (data >= 0x80))


def _encode_as_symbols(words: Words, vocabulary: pa.Array) -> str:
    """Encode each word as one character: its vocabulary index plus 1, or 0 if out of vocabulary."""
    codes = pc.index_in(words.strings, vocabulary).fill_null(-1).to_numpy() + 1
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


class _Matcher:
    """Matcher for benchmark items. The automaton is built lazily, once per worker."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self._items = items
        self._window = window

    @cached_property
    def _compiled(self) -> tuple[pa.Array, ahocorasick.Automaton]:
        texts = pa.array([text for _, text in self._items], pa.large_binary())
        words = _normalised_words(Ragged.from_binary(texts))
        vocabulary = words.strings.unique()
        symbols = _encode_as_symbols(words, vocabulary)
        bounds = words.text_bounds.tolist()
        automaton = ahocorasick.Automaton()
        for (item_id, _), item_start, item_end in zip(self._items, bounds, bounds[1:]):
            length = min(self._window, item_end - item_start)
            for start in range(item_start, item_end - length + 1) if length else ():
                pattern = symbols[start : start + length]
                if pattern not in automaton:
                    automaton.add_word(pattern, (length, []))
                automaton.get(pattern)[1].append(item_id)
        automaton.make_automaton()
        return vocabulary, automaton

    def scan(self, texts: Ragged) -> tuple:
        """Return the word count, matched spans and matching item ids for each text."""
        vocabulary, automaton = self._compiled
        words = _normalised_words(texts)
        n_words = np.diff(words.text_bounds)
        word_to_text = np.repeat(np.arange(texts.size), n_words)
        is_hit = np.zeros(len(word_to_text), bool)
        ids_by_text = defaultdict(set)
        matches = (
            automaton.iter(_encode_as_symbols(words, vocabulary))
            if len(automaton)
            else ()
        )
        for last_word, (length, item_ids) in matches:
            if word_to_text[last_word - length + 1] == word_to_text[last_word]:
                is_hit[last_word - length + 1 : last_word + 1] = True
                ids_by_text[word_to_text[last_word]].update(item_ids)

        sorted_ids = [
            sorted(ids_by_text[i] - {None}) if i in ids_by_text else []
            for i in range(texts.size)
        ]
        spans = _build_match_spans(texts, words, word_to_text, np.flatnonzero(is_hit))
        return n_words, spans, pa.array(sorted_ids, pa.list_(pa.string()))


def _build_match_spans(
    texts: Ragged, words: Words, word_to_text: np.ndarray, hits: np.ndarray
) -> pa.ListArray:
    # Offset by the text index to leave a gap between texts, so no span crosses a text boundary.
    offset_hits = hits + word_to_text[hits]
    first_words = hits[np.diff(offset_hits, prepend=-2) != 1]
    last_words = hits[np.diff(offset_hits, append=-2) != 1]
    text_indices = word_to_text[first_words]
    return group_matches_by_text(
        texts,
        text_indices,
        first_word=(first_words - words.text_bounds[text_indices]).astype(np.int32),
        end_word=(last_words + 1 - words.text_bounds[text_indices]).astype(np.int32),
        start=byte_to_char_offsets(texts, text_indices, words.starts[first_words]),
        end=byte_to_char_offsets(texts, text_indices, words.ends[last_words]),
    )
