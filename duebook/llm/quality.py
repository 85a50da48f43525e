"""Quality classification with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features: its hashed word and word-shape n-grams. Each feature is
scaled by the log-count ratio of its n-gram in good versus bad documents, and a linear hinge-loss
model is fitted on the result by dual coordinate descent (Hsieh et al., 2008).

A very long text contains nearly every n-gram, so texts are split into equal passages of bounded
length. Each passage is a training example, and a text's margin is the mean over all its passages.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer

from duebook.llm.training import SampleLimits, sample_labelled_documents
from duebook.llm.words import (
    Terms,
    Words,
    to_list_array,
    map_texts,
    ngrams,
    row_offsets,
    split_words,
)
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

# Word n-grams hash into the first `2**_HASH_BITS` features, and shape n-grams into the second half.
_HASH_BITS = 19
_NUM_FEATURES = 2 << _HASH_BITS
_WORD_SHAPE_RULES = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{N}+": "9"}

_PASSAGE_WORDS = 256
_MIN_PASSAGES = 2
_MAX_EPOCHS = 100
_GRADIENT_TOLERANCE = 0.1
# A text with a margin of 1 scores about 0.95.
_LOGITS_PER_MARGIN = 3.0


def _to_word_shapes(spellings: pa.Array) -> pa.Array:
    for pattern, shape in _WORD_SHAPE_RULES.items():
        spellings = pc.replace_substring_regex(spellings, pattern, shape)
    return spellings


def _split_passages(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words indexed by passage, and the text index of each passage.

    Every text has at least one passage.
    """
    words = split_words(texts)
    offsets = row_offsets(words.rows, len(texts))
    lengths = np.diff(offsets)
    passage_counts = lengths // _PASSAGE_WORDS + 1
    positions = np.arange(len(words.rows)) - offsets[words.rows]
    passage_offsets = passage_counts.cumsum() - passage_counts
    rows = (
        passage_offsets[words.rows]
        + positions * passage_counts[words.rows] // lengths[words.rows]
    )
    return words._replace(rows=rows), np.arange(len(texts)).repeat(passage_counts)


def _extract_ngram_families(words: Words) -> Iterator[list[Terms]]:
    """Yield word n-grams, then shape n-grams. An immediately repeated word gets a distinct shape."""
    lowered = words.hashed(pc.utf8_lower)
    shapes = words.hashed(_to_word_shapes)
    yield [lowered, ngrams(lowered, 2)]
    shapes.hashes[1:] += (words.codes[1:] == words.codes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    yield [ngrams(shapes, 1), ngrams(shapes, 3)]


def _extract_binary_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and passage index of each distinct (feature, passage) pair."""
    keys = np.concatenate(
        [
            (2 * rows + family) << _HASH_BITS
            | (hashes >> (64 - _HASH_BITS)).view(np.int64)
            for family, family_ngrams in enumerate(_extract_ngram_families(words))
            for hashes, rows in family_ngrams
        ]
    )
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return (keys & (_NUM_FEATURES - 1)).astype(np.int32), keys >> (_HASH_BITS + 1)


def _scale_features(
    features: np.ndarray, rows: np.ndarray | int, ratios: np.ndarray
) -> np.ndarray:
    """Scale binary features by log-count ratio and L2-normalize per passage and n-gram family."""
    values = ratios[features]
    group_ids = 2 * rows + (features >> _HASH_BITS)
    norms = np.sqrt(np.bincount(group_ids, values * values)).astype(np.float32)
    return values / np.maximum(norms, 1e-9)[group_ids]


def log_count_ratios(good_counts: np.ndarray, bad_counts: np.ndarray) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of good to bad passages, or 0 if too rare."""
    is_frequent = good_counts + bad_counts >= _MIN_PASSAGES
    good = good_counts[is_frequent] + 1.0
    bad = bad_counts[is_frequent] + 1.0
    ratios = np.zeros(len(is_frequent), np.float32)
    ratios[is_frequent] = np.log((good / good.sum()) / (bad / bad.sum()))
    return ratios


def fit_linear_svm(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse (features, values) rows and return its weights and bias.

    Each step solves exactly for one example's dual variable, constrained to [0, `cost`].
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(examples))
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for index in rng.permutation(len(examples)):
            (features, values), sign = examples[index], signs[index]
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            dual = min(max(duals[index] - gradient / hessian_diag[index], 0.0), cost)
            if step := sign * (dual - duals[index]):
                max_gradient = max(max_gradient, abs(gradient))
                weights[features] += np.float32(step) * values
                bias, duals[index] = bias + step, dual
        if max_gradient < _GRADIENT_TOLERANCE:
            break
    else:
        log.warning(
            "The fit did not converge: a gradient of %.2f was left.", max_gradient
        )
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is 8 MB regardless of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        words, text_ids = _split_passages(texts)
        features, rows = _extract_binary_features(words)
        contributions = self.weights[features] * _scale_features(
            features, rows, self.ratios
        )
        margins = (
            np.bincount(text_ids[rows], contributions, len(texts))
            / np.bincount(text_ids)
            + self.bias
        )
        return pa.array((1 + np.tanh(_LOGITS_PER_MARGIN * margins / 2)) / 2)

    def score(self, text: Column | str = "text") -> Column:
        """Return a quality score from 0 to 1 for each full text, where 0.5 or more means good.

        Requires no shuffle. A null or empty text has no features and is scored by the bias alone.
        """
        return map_texts(self._scores, text, "double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    cost: float = 1.0,
) -> QualityModel:
    """Fit a quality classifier on `labels` (`doc_id`, `label`: 1 for good, 0 for bad).

    `bound` limits the training sample, and `cost` is the SVM regularization parameter C. If the
    sample has only one class, the model always predicts that class. If it is empty, the model always
    predicts good. Duplicate rows are not deduplicated, and extra columns are ignored. Logs a warning
    if the fit does not converge.
    """

    def extract_passage_features(texts: pa.Array) -> pa.Array:
        words, text_ids = _split_passages(texts)
        return to_list_array(
            to_list_array(*_extract_binary_features(words), len(text_ids)),
            text_ids,
            len(texts),
        )

    passages = posexplode_outer(
        map_texts(extract_passage_features, "text", "array<array<int>>")
    )
    sample = (
        sample_labelled_documents(docs, labels, bound)
        .select(
            "doc_id",
            (col("label").cast("int") == 1).alias("good"),
            passages.alias("passage", "features"),
        )
        .toArrow()
    )
    good_mask = np.array(sample["good"].to_pylist(), bool)
    if good_mask.all() or not good_mask.any():
        zeros = np.zeros(_NUM_FEATURES, np.float32)
        return QualityModel(zeros, zeros, 1.0 if good_mask.all() else -1.0)

    passage_features = [features.values.to_numpy() for features in sample["features"]]
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for features, is_good in zip(passage_features, good_mask):
        counts[int(is_good), features] += 1
    ratios = log_count_ratios(counts[1], counts[0])
    # Sort the examples so that the fit does not depend on how the documents were partitioned.
    order = np.lexsort([sample["passage"].to_numpy(), sample["doc_id"].to_numpy()])
    examples = [
        (passage_features[i], _scale_features(passage_features[i], 0, ratios))
        for i in order
    ]
    return QualityModel(
        ratios,
        *fit_linear_svm(examples, 2.0 * good_mask[order] - 1, _NUM_FEATURES, cost),
    )
