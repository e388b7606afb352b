"""Test corpora and Python reference implementations. All texts, insults and chats are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelwatch.llm.batches import Ragged
from keelwatch.llm.tables import CORPUS_SCHEMAS
from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "ÀÉ ß İ 漢字 🙂 x  　y",
    "it's  we'll\r\n\r\n  'd ''s <|endoftext|>'re <|endoftext| 12,5\x00",
]
INSULTS = ["blockhead", "nitwit", "dummkopf"]
FOOTER = "Subscribe to our newsletter for more."

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa ré si tö vu".split()


def prose(seed, n_words):
    """Generate a single line of sentences made of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = prose(rng.random(), 1)
    return " ".join(words)


def documents(spark, texts, *extra_cols):
    """Create a DataFrame from texts or (id, text) pairs, adding ``extra_cols`` as constants."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    docs = create_df(spark, "doc_id bigint, text string", rows)
    return docs.select("*", *(F.lit("mine").alias(name) for name in extra_cols))


def batch(texts):
    return Ragged.from_binary(pa.array(texts, pa.string()))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingle_set(text, length):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[start : start + length]) for start in starts}


def similar_by_brute_force(texts_by_id, length, threshold):
    """Return all id pairs whose shingle sets have a Jaccard similarity >= ``threshold``."""
    shingles = {
        doc_id: shingle_set(text, length) for doc_id, text in texts_by_id.items()
    }
    return [
        (left, right)
        for (left, a), (right, b) in combinations(sorted(shingles.items()), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def contamination_by_brute_force(text, items, ngram_size=10):
    """Return a text's word count, matched word positions and matching benchmark item ids."""

    def split_words(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def odd_corpus():
    """Build all corpus tables with duplicates, boilerplate, insults, benchmark leaks and nulls."""
    benchmark_text = prose("item", 25)
    texts = [prose(n, 40) + f"\n{FOOTER}" * (n % 2) for n in range(120)]
    texts += [
        f"{prose(n, 30)} You {INSULTS[n % 3]}. {prose(-n, 9)}" for n in range(120, 180)
    ]
    texts += [prose("copy", 200)] * 3 + [replace_random_words(prose("copy", 200), 1, 1)]
    texts += [
        f"{prose('leak', 30)} {benchmark_text}",
        FOOTER,
        prose("long", 30_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = [(n, text, None, "a", len(text or "")) for n, text in enumerate(texts)]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.1],
        [1.0, 0.1],
        [0.0, 1.0],
        [0.0, 0.0],
        [1.0, None],
        None,
    ]
    return {
        "documents": docs,
        "benchmark": [(7, benchmark_text), (8, None)],
        "labels": [(n, None, int(n >= 120)) for n in range(180)] + [(180, 1, None)],
        "embeddings": [(n, v, 1) for n, v in enumerate(vectors)]
        + [(9, [1.0, 0.0], None)],
        "conversations": [
            (1, 0, "user", "Which way is the station?"),
            (1, 1, None, None),
            (1, 2, "assistant", "> Which way is the station?\nTurn left."),
        ],
    }


def write_corpus(output_dir, **tables):
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
