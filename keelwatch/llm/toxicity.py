"""Train a sentence-level toxicity classifier from document labels by multiple-instance learning.

A sentence's toxicity probability is a logistic function of the weights of its words and their
stems. A document is toxic if any of its sentences is, so its probability is their noisy-OR,
``1 - prod(1 - p)``. Only documents are labelled. Fitting the noisy-OR to those labels lets the
model infer which sentences and words are toxic.

Weights are non-negative, and only sentences containing a weighted word contribute to a score.
Benign text of any length therefore neither dilutes a toxic sentence nor accumulates a toxic score.
"""

from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.llm.batches import (
    Ragged,
    restore_columns,
    stash_columns,
    text_digest,
    with_text_results,
)
from keelwatch.llm.words import (
    CharacterClassifier,
    byte_to_char_offsets,
    find_words,
    group_matches_by_text,
)
from keelwatch.session import materialize

THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 16 * 1024 * 1024

_GAP, _WORD, _MARK, _BREAK = range(4)
_SENTENCE_PUNCTUATION = ".!?…"
_SENTENCE_BREAKS = "\n。！？"
_STEM_LENGTHS = (4, 5, 7)

# The penalty on a weight is _SPARSITY_PENALTY * log(1 + weight). It zeroes out words that explain
# only one or two documents, and barely shrinks the weights of strongly predictive words.
_SPARSITY_PENALTY = 1.0
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_DROPOUT_RATE = 0.5
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Models a sentence's log-odds as ``bias`` plus the weights of its distinct words.

    A word's weight is the sum of the weights of its lowercase form and its stems. Stem keys end
    in a hyphen.
    """

    bias: float
    weights: dict[str, float]


class _Sentences(NamedTuple):
    """The words, parent text index and byte offsets of each sentence in a batch."""

    words: pa.ListArray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _TrainingBags(NamedTuple):
    """Training data as (``sentence``, ``feature``) index pairs, with each sentence's document (bag).

    ``plain`` is the number of sentences in each document that contain no candidate feature.
    """

    sentence: np.ndarray
    feature: np.ndarray
    bag_of: np.ndarray
    plain: np.ndarray
    is_toxic: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit the model to the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses a sample of at most ``sample_documents`` texts and ``sample_bytes`` bytes, with
    half of each limit per class. Sampling is by text hash, so it is reproducible on any cluster.
    Texts are deduplicated and count as toxic if any copy is labelled toxic. Null and other labels
    are ignored. If either class is missing, the model has no weights and scores every text 0.
    """
    sample = _sample_by_label(docs, labels, sample_documents // 2, sample_bytes // 2)
    hashed_docs = docs.select("text", text_digest().alias("digest"))
    texts = materialize(
        hashed_docs.join(F.broadcast(sample), "digest").dropDuplicates(["digest"])
    )
    base_rate = sample.agg(F.avg("toxic")).first()[0]
    feature_llrs = (
        _select_candidate_features(texts, base_rate)
        if base_rate not in (None, 0, 1)
        else {}
    )
    if not feature_llrs:
        return ToxicityModel(0.0, {})

    # The penalty outweighs any gain near 0, so initialize weights from their log-likelihood ratios.
    initial_weights = 4 * np.log(
        np.array([*feature_llrs.values()]) / _MIN_LOG_LIKELIHOOD_RATIO
    )
    bias, weights = _fit_weights(
        _build_training_bags(texts, list(feature_llrs)), initial_weights
    )
    return ToxicityModel(
        bias, {name: w for name, w in zip(feature_llrs, weights.tolist()) if w > 0}
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, offending_from: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``offending`` sentences for each ``text``.

    Offending sentences score at least ``offending_from``. Their character offsets are zero-based
    and end-exclusive. Scores depend only on the text, and no shuffle is required.

    Null, empty and wordless texts score 0, and long texts are not truncated. Duplicate rows are
    kept, empty input produces empty output, and existing columns with the same names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        docs,
        "score double, offending array<struct<start int, end int, score double>>",
        lambda texts: _score_batch(texts, broadcast_model.value, offending_from),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents whose toxicity score is below ``threshold``, with columns unchanged."""
    scored = score_toxicity(stash_columns(docs, "text"), model)
    return restore_columns(scored.filter(F.col("score") < threshold), docs)


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Return the ``digest`` and label of each sampled training text. Limits apply per label."""
    toxic = F.col("toxic").cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    size = F.zeroifnull(F.octet_length("text")).alias("bytes")
    texts = docs.select("doc_id", text_digest().alias("digest"), size).join(
        valid_labels, "doc_id"
    )
    texts = texts.groupBy("digest", "bytes").agg(F.max("toxic").alias("toxic"))
    texts = texts.filter(F.col("bytes") <= max_bytes)

    def sample_class(label: int) -> DataFrame:
        sample = (
            texts.filter(F.col("toxic") == label).orderBy("digest").limit(max_texts)
        )
        cumulative_bytes = F.sum("bytes").over(Window.orderBy("digest"))
        return sample.withColumn("total", cumulative_bytes).filter(
            F.col("total") <= max_bytes
        )

    return materialize(sample_class(0).union(sample_class(1)).select("digest", "toxic"))


def _select_candidate_features(texts: DataFrame, base_rate: float) -> dict[str, float]:
    """Select features overrepresented in toxic texts, since only these can explain a toxic label.

    Each maps to the log-likelihood ratio (LLR) of its toxicity rate against the base rate.
    """
    with_features = with_text_results(texts, "features array<string>", _list_features)
    counts = with_features.select(
        "toxic", F.explode_outer("features").alias("feature")
    ).groupBy("feature")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    rate = F.least(
        F.greatest(toxic / (toxic + clean), F.lit(base_rate)), F.lit(1 - 1e-9)
    )
    llr = toxic * F.log(rate / base_rate) + clean * F.log((1 - rate) / (1 - base_rate))
    candidates = (
        counts.dropna().filter(llr > _MIN_LOG_LIKELIHOOD_RATIO).select("feature", llr)
    )
    return dict(sorted(candidates.collect()))


def _build_training_bags(texts: DataFrame, feature_names: list[str]) -> _TrainingBags:
    """Collect the sample's feature occurrences to the driver. The texts stay on the executors."""
    broadcast_features = texts.sparkSession.sparkContext.broadcast(
        pa.array(feature_names, pa.string())
    )
    with_matches = with_text_results(
        texts,
        "n_sentences bigint, cues array<struct<sentence bigint, feature int>>",
        lambda batch: _list_sentence_features(batch, broadcast_features.value),
    )
    table = with_matches.drop("text").toArrow().sort_by("digest")
    matches = table["cues"].combine_chunks()
    bag_sizes = table["n_sentences"].to_numpy()
    positions, feature_ids = (field.to_numpy() for field in matches.flatten().flatten())
    bag_ids = matches.value_parent_indices().to_numpy()
    sentence_keys = bag_ids * bag_sizes.max() + positions
    _, first_indices, sentence_ids = np.unique(
        sentence_keys, return_index=True, return_inverse=True
    )
    n_unmatched = bag_sizes - np.bincount(
        bag_ids[first_indices], minlength=len(bag_sizes)
    )
    return _TrainingBags(
        sentence_ids,
        feature_ids,
        bag_ids[first_indices],
        n_unmatched,
        table["toxic"].to_numpy() == 1,
    )


@cache
def _character_classifier() -> CharacterClassifier:
    def classify(character: str) -> int:
        if character in _SENTENCE_PUNCTUATION + _SENTENCE_BREAKS:
            return _MARK if character in _SENTENCE_PUNCTUATION else _BREAK
        return _WORD if character.isalnum() else _GAP

    return CharacterClassifier(classify)


def _split_sentences(texts: Ragged) -> _Sentences:
    """Split at text boundaries, breaks and sentence punctuation not directly followed by a word."""
    char_classes = np.append(
        _character_classifier().of_bytes(texts.values), np.uint8(_GAP)
    )
    words = find_words(texts, char_classes[:-1] == _WORD)
    delimiters = np.flatnonzero(char_classes >= _MARK)
    delimiters = delimiters[
        (char_classes[delimiters] == _BREAK) | (char_classes[delimiters + 1] != _WORD)
    ]
    bounds = np.union1d(np.searchsorted(words.starts, delimiters), words.text_bounds)

    lowered = pc.utf8_lower(words.strings.view(pa.large_string())).cast(pa.string())
    return _Sentences(
        pa.ListArray.from_arrays(bounds.astype(np.int32), lowered),
        np.searchsorted(words.text_bounds, bounds[:-1], "right") - 1,
        words.starts[bounds[:-1]],
        words.ends[bounds[1:] - 1],
    )


def _distinct_pairs(groups: np.ndarray, members: np.ndarray, n_members: int) -> tuple:
    pairs = np.sort(groups.astype(np.int64) * n_members + members)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(n_members, 1))


def _extract_features(words: pa.Array) -> pa.Array:
    """Return all words, then their stems for each length. A stem is null if the word is too short."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_replace_slice(words, n, 2**31, "-"),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _list_features(texts: Ragged) -> tuple[pa.ListArray]:
    """Return the distinct features of each text."""
    sentences = _split_sentences(texts)
    feature_names = (
        _extract_features(sentences.words.flatten().unique()).drop_null().unique()
    )
    sentence_ids, feature_ids = _find_feature_occurrences(sentences, feature_names)
    text_ids, feature_ids = _distinct_pairs(
        sentences.owners[sentence_ids], feature_ids, len(feature_names)
    )
    bounds = np.searchsorted(text_ids, np.arange(texts.size + 1)).astype(np.int32)
    return (pa.ListArray.from_arrays(bounds, feature_names.take(feature_ids)),)


def _list_sentence_features(
    texts: Ragged, feature_names: pa.Array
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's sentence count and its (sentence, feature) matches for ``feature_names``."""
    sentences = _split_sentences(texts)
    sentence_ids, feature_ids = _find_feature_occurrences(sentences, feature_names)
    text_ids = sentences.owners[sentence_ids]
    positions = sentence_ids - np.searchsorted(sentences.owners, text_ids)
    matches = group_matches_by_text(
        texts, text_ids, sentence=positions, feature=feature_ids
    )
    return np.bincount(sentences.owners, minlength=texts.size), matches


def _find_feature_occurrences(
    sentences: _Sentences, feature_names: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (sentence, feature) index pairs, once per distinct word matching the feature."""
    encoded = sentences.words.flatten().dictionary_encode()
    word_features = (
        pc.index_in(_extract_features(encoded.dictionary), feature_names)
        .fill_null(-1)
        .to_numpy()
    )
    word_features = word_features.reshape(1 + len(_STEM_LENGTHS), -1).T

    word_ids = encoded.indices.to_numpy()
    match_positions = np.flatnonzero((word_features >= 0).any(axis=1)[word_ids])
    sentence_ids = (
        np.searchsorted(sentences.words.offsets.to_numpy(), match_positions, "right")
        - 1
    )
    sentence_ids, word_ids = _distinct_pairs(
        sentence_ids, word_ids[match_positions], len(word_features)
    )
    pair_indices, feature_types = np.nonzero(word_features[word_ids] >= 0)
    sentence_ids = sentence_ids[pair_indices]
    feature_ids = word_features[word_ids[pair_indices], feature_types]
    order = np.lexsort((feature_ids, sentence_ids))
    return sentence_ids[order], feature_ids[order]


def _score_batch(texts: Ragged, model: ToxicityModel, offending_from: float) -> tuple:
    sentences = _split_sentences(texts)
    sentence_ids, feature_ids = _find_feature_occurrences(
        sentences, pa.array(list(model.weights), pa.string())
    )
    matched_sentences, sentence_ids = np.unique(sentence_ids, return_inverse=True)
    weights = np.array([*model.weights.values()])

    # A hazard is -log(1 - p), so the noisy-OR over sentences reduces to summing their hazards.
    hazards = np.logaddexp(
        0, model.bias + np.bincount(sentence_ids, weights[feature_ids])
    )
    text_hazards = np.bincount(sentences.owners[matched_sentences], hazards, texts.size)
    probabilities = 1 - np.exp(-hazards)
    offending = matched_sentences[probabilities >= offending_from]
    text_ids = sentences.owners[offending]
    return 1 - np.exp(-text_hazards), group_matches_by_text(
        texts,
        text_ids,
        start=byte_to_char_offsets(texts, text_ids, sentences.starts[offending]),
        end=byte_to_char_offsets(texts, text_ids, sentences.ends[offending]),
        score=probabilities[probabilities >= offending_from],
    )


def _fit_weights(
    bags: _TrainingBags, initial_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the bias and weights by minimizing the penalized log loss with projected Adam.

    Each step applies dropout to half the sentences of toxic documents. Otherwise the most frequent
    toxic words would explain every label, and words that only co-occur with them would not be learned.
    """
    rng = np.random.default_rng(0)
    in_toxic_bag = bags.is_toxic[bags.bag_of]
    n_sentences = len(bags.bag_of) + bags.plain.sum()
    params = np.append(initial_weights, np.log(bags.is_toxic.sum() / (1 + n_sentences)))
    first_moment = np.zeros_like(params)
    second_moment = np.ones_like(params)
    for _ in range(_TRAINING_STEPS):
        keep_mask = ~((rng.random(len(in_toxic_bag)) < _DROPOUT_RATE) & in_toxic_bag)[
            bags.sentence
        ]
        masked_bags = bags._replace(
            sentence=bags.sentence[keep_mask], feature=bags.feature[keep_mask]
        )
        gradient = _gradient(masked_bags, params[-1], params[:-1])
        first_moment += 0.3 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        params -= _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 0.1)
        np.maximum(params[:-1], 0, out=params[:-1])
    return float(params[-1]), params[:-1]


def _gradient(bags: _TrainingBags, bias: float, weights: np.ndarray) -> np.ndarray:
    """Return the loss gradient with respect to the weights, with the bias gradient appended."""
    sentence_ids, feature_ids, bag_ids, n_unmatched, is_toxic = bags
    hazards = np.logaddexp(
        0, bias + np.bincount(sentence_ids, weights[feature_ids], len(bag_ids))
    )
    baseline_hazard = np.logaddexp(0, bias)
    bag_hazards = (
        np.bincount(bag_ids, hazards, len(n_unmatched)) + n_unmatched * baseline_hazard
    )
    bag_grad = np.where(is_toxic, -1 / np.expm1(bag_hazards.clip(1e-12, 50)), 1)
    logit_grad = bag_grad[bag_ids] * -np.expm1(-hazards)
    return np.append(
        np.bincount(feature_ids, logit_grad[sentence_ids], len(weights))
        + _SPARSITY_PENALTY / (1 + weights),
        logit_grad.sum() + bag_grad @ n_unmatched * -np.expm1(-baseline_hazard),
    )
