"""Compression-based toxicity classification using one zstandard dictionary per class.

Each sliding window of a text is compressed with a dictionary trained on toxic text and with one
trained on ordinary text. The bytes saved by each dictionary are the window's two gains. The toxic
gain is evidence for toxicity and the ordinary gain is evidence against it. The log-odds of each
gain and the decision threshold are calibrated on held-out documents.

Toxic documents are mostly ordinary prose, so dictionaries built on frequency alone would be nearly
identical. Training therefore selects n-grams that are frequent in one class and rarer in the other.
For the same reason, the gains are weighted rather than simply subtracted: an ordinary phrase next
to an insult must not cancel it out.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    octet_length,
)

from duebook.llm.frames import shard_id
from duebook.llm.training import SampleLimits, sample_labelled_documents
from duebook.llm.words import map_texts
from duebook.plans.keyed import union_all
from duebook.plans.lineage import scratch_tables
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_GRAM_BYTES = 6
# Below 64 bytes zstandard stores literals raw, so only dictionary matches change the length.
_WINDOW_BYTES = 60
_STRIDE_BYTES = 48
# Padding that makes every window compressible and lets matches extend to its last byte.
_TRAILER = bytes(32)
# Never occurs in UTF-8, so no match spans two dictionary entries.
_SEPARATOR = b"\xff"
_INCOMPRESSIBLE = bytes(range(1, _WINDOW_BYTES + 1)) + _TRAILER

_DELIMITERS = (string.punctuation + string.whitespace).encode()
_DELIMITERS_TO_SPACES = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))

_NUM_FOLDS = 5
# An entry must occur in at least this many documents not yet covered by `_COVERS` entries.
_MIN_SUPPORT = 3
_COVERS = 8
# A gain cannot exceed the padded window size, so this offset maps every gain to an array index.
_BASELINE_BYTES = _WINDOW_BYTES + len(_TRAILER)


@dataclass(frozen=True)
class DictionaryTrainingConfig:
    """Settings for training the two dictionaries on the labelled sample.

    Each dictionary holds up to `size_bytes` of entries, selected from ten times as many candidates.
    An n-gram qualifies for the toxic dictionary if it is at least `toxic_contrast` times as
    frequent in toxic text as in ordinary text. `ordinary_contrast` is the reverse ratio, and is
    lower because toxic documents also contain ordinary prose. N-gram counts are capped at
    `max_repeats` per document so that no single document dominates.
    """

    size_bytes: int = 14_000
    toxic_contrast: float = 25.0
    ordinary_contrast: float = 3.0
    max_repeats: int = 8

    @property
    def entries(self) -> int:
        return self.size_bytes // (_GRAM_BYTES + len(_SEPARATOR))


def _normalize_text(text: str) -> bytes:
    return b" " + text.lower().encode().translate(_DELIMITERS_TO_SPACES) + b" "


def _extract_byte_ngrams(text: str, max_repeats: int) -> np.ndarray:
    """Return the text's byte n-grams as sorted integers, each at most `max_repeats` times."""
    data = np.frombuffer(_normalize_text(text), np.uint8)
    ngrams = np.zeros(max(len(data) - _GRAM_BYTES + 1, 0), np.int64)
    for offset in range(_GRAM_BYTES):
        ngrams = ngrams << 8 | data[offset : offset + len(ngrams)]
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    return np.repeat(unique_ngrams, np.minimum(counts, max_repeats))


def _map_texts_to_arrays(func: Callable[[str], np.ndarray]) -> Column:
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text) for text in texts.to_pylist()], pa.list_(pa.int64())
        )

    return map_texts(map_batch, "text", "array<long>")


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_GRAM_BYTES,
        window_log=max(len(content) + 2 * _BASELINE_BYTES, 2**13).bit_length(),
        hash_log=16,
        chain_log=14,
        search_log=4,
    )
    padding = 8 * _SEPARATOR
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes = b""
    ordinary: bytes = b""

    def gains(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-window gains as a flat list of (toxic, ordinary) pairs."""
        compress_baseline, *compressors = map(
            _make_compressor, (b"", self.toxic, self.ordinary)
        )
        max_length = len(compress_baseline(_INCOMPRESSIBLE))

        def compute_gains(data: bytes) -> np.ndarray:
            starts = range(
                0, max(len(data) - _WINDOW_BYTES + _STRIDE_BYTES, 1), _STRIDE_BYTES
            )
            windows = [
                data[start : start + _WINDOW_BYTES] + _TRAILER for start in starts
            ]
            toxic_lengths, ordinary_lengths = (
                list(map(len, map(compress, windows))) for compress in compressors
            )
            # The baseline can only be below `max_length` if both dictionaries shorten the window.
            baseline_lengths = [
                max_length if max_length in lengths else len(compress_baseline(window))
                for window, *lengths in zip(windows, toxic_lengths, ordinary_lengths)
            ]
            return (
                baseline_lengths - np.array([toxic_lengths, ordinary_lengths])
            ).ravel("F")

        return pa.array(
            [compute_gains(_normalize_text(text)) for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )


def _compute_toxicity_scores(gains: pa.Array, gain_logits: np.ndarray) -> np.ndarray:
    """Return the log-odds of each text's most toxic passage, minus a length penalty."""

    def score_text(window_gains: np.ndarray) -> float:
        logits = gain_logits[[0, 1], window_gains.reshape(-1, 2) + _BASELINE_BYTES].sum(
            axis=1
        )
        prefix_sums = np.concatenate([[0], np.cumsum(logits)])
        return (prefix_sums - np.minimum.accumulate(prefix_sums)).max() - np.log(
            len(prefix_sums)
        )

    return np.array(
        [score_text(window_gains.values.to_numpy()) for window_gains in gains], float
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: dictionaries, the log-odds of their gains, and a decision threshold."""

    dictionaries: CompressionDictionaries
    gain_logits: np.ndarray
    threshold: float

    def _scores(self, texts: pa.Array) -> pa.Array:
        margin = (
            _compute_toxicity_scores(self.dictionaries.gains(texts), self.gain_logits)
            - self.threshold
        )
        return pa.array((1 + np.tanh(margin / 2)) / 2)

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1 for each full text, where 0.5 or more means toxic.

        Scoring requires no shuffle. A single toxic passage anywhere in a long text is enough to
        flag it. A null or empty text is treated as one blank window and is not toxic.
        """
        return map_texts(self._scores, text, "double")


def _select_candidate_ngrams(
    sample: DataFrame, training: DictionaryTrainingConfig
) -> np.ndarray:
    """Return each class's most frequent n-grams among those that are rarer in the other class.

    Holding out a fold changes the counts, so candidates use a lower contrast than the dictionaries.
    """
    ngrams = _map_texts_to_arrays(
        lambda text: _extract_byte_ngrams(text, training.max_repeats)
    )
    class_bytes = dict(sample.groupBy("toxic").agg(F.sum("size")).collect())
    counts = (
        sample.select("toxic", explode_outer(ngrams).alias("gram"))
        .groupBy("gram")
        .agg(
            count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("ordinary")
        )
        .filter(col("gram").isNotNull())
    )

    def select_top_ngrams(
        class_count: Column, other_count: Column, size_ratio: float, contrast: float
    ) -> DataFrame:
        is_distinctive = (class_count >= _MIN_SUPPORT) & (
            class_count >= contrast ** (2 / 3) * size_ratio * (other_count + 0.5)
        )
        return (
            counts.filter(is_distinctive)
            .orderBy(class_count.desc(), "gram")
            .limit(10 * training.entries)
        )

    toxic = col("toxic")
    ordinary = col("ordinary")
    toxic_ratio = class_bytes[True] / class_bytes[False]
    candidates = select_top_ngrams(
        toxic, ordinary, toxic_ratio, training.toxic_contrast
    ).union(
        select_top_ngrams(ordinary, toxic, 1 / toxic_ratio, training.ordinary_contrast)
    )
    return np.unique(candidates.toArrow()["gram"].to_numpy())


class _OccurrenceMatrix:
    """Sparse document-term matrix of the candidate n-grams in the sample."""

    def __init__(self, sample: DataFrame, training: DictionaryTrainingConfig) -> None:
        def lookup_indices(text: str) -> np.ndarray:
            ngrams = _extract_byte_ngrams(text, training.max_repeats)
            indices = np.searchsorted(vocab, ngrams)
            return indices[vocab_with_sentinel[indices] == ngrams]

        vocab = _select_candidate_ngrams(sample, training)
        vocab_with_sentinel = np.append(vocab, -1)
        table = sample.select(
            "toxic",
            "fold",
            "size",
            _map_texts_to_arrays(lookup_indices).alias("places"),
        ).toArrow()
        self.grams, self.training = vocab, training
        self.toxic, self.fold, self.size = (
            table[n].to_numpy() for n in ("toxic", "fold", "size")
        )
        self.rows = pc.list_parent_indices(table["places"].combine_chunks()).to_numpy()
        self.places = pc.list_flatten(table["places"]).to_numpy()

    def _cover(
        self,
        class_mask: np.ndarray,
        other_mask: np.ndarray,
        contrast: float,
        max_entries: int,
    ) -> list[bytes]:
        """Greedily select the n-grams found in the most under-covered documents of the class."""
        rows, cols, vocab_size = self.rows, self.places, len(self.grams)
        class_counts, other_counts = (
            np.bincount(cols[mask[rows]], minlength=vocab_size)
            for mask in (class_mask, other_mask)
        )
        size_ratio = self.size[class_mask].sum() / max(self.size[other_mask].sum(), 1)
        is_first = np.diff(rows * vocab_size + cols, prepend=-1) != 0
        is_eligible = (
            is_first
            & class_mask[rows]
            & (class_counts >= contrast * size_ratio * (other_counts + 0.5))[cols]
        )
        rows, cols = rows[is_eligible], cols[is_eligible]

        cover_counts = np.zeros(len(class_mask), int)
        entries = []
        while len(cols) and len(entries) < max_entries:
            support = np.bincount(cols)
            if support[best := support.argmax()] < _MIN_SUPPORT:
                break
            entries.append(int(self.grams[best]).to_bytes(_GRAM_BYTES))
            cover_counts[rows[cols == best]] += 1
            remaining = (cols != best) & (cover_counts[rows] < _COVERS)
            rows, cols = rows[remaining], cols[remaining]
        return entries[::-1]

    def train(self, held_out_fold: int = -1) -> CompressionDictionaries:
        train_mask = self.fold != held_out_fold
        toxic_mask = train_mask & self.toxic
        ordinary_mask = train_mask & ~self.toxic
        training = self.training
        toxic_entries = self._cover(
            toxic_mask, ordinary_mask, training.toxic_contrast, training.entries
        )
        # Cap at the toxic entry count: ordinary text could fill any budget with spurious n-grams.
        ordinary_entries = self._cover(
            ordinary_mask, toxic_mask, training.ordinary_contrast, len(toxic_entries)
        )
        return CompressionDictionaries(
            _SEPARATOR.join(toxic_entries), _SEPARATOR.join(ordinary_entries)
        )


def _fit_log_odds(gains: np.ndarray, in_class: np.ndarray) -> np.ndarray:
    """Estimate each gain's log-odds for the dictionary's class, non-decreasing in the gain."""
    class_freq, other_freq = (
        np.bincount(gains[mask] + _BASELINE_BYTES, minlength=2 * _BASELINE_BYTES + 1)
        / mask.sum()
        for mask in (in_class, ~in_class)
    )
    logits = np.log((class_freq + 1 / len(gains)) / (other_freq + 1 / len(gains)))
    lower_half = logits[_BASELINE_BYTES::-1]
    upper_half = logits[_BASELINE_BYTES:]
    return np.append(
        np.minimum.accumulate(lower_half)[:0:-1], np.maximum.accumulate(upper_half)
    )


def _calibrate(gains: pa.Array, is_toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the log-odds of both gains and the positive threshold with the fewest errors."""
    toxic_gains, ordinary_gains = gains.flatten().to_numpy().reshape(-1, 2).T
    in_toxic_doc = is_toxic[pc.list_parent_indices(gains).to_numpy()[::2]]
    gain_logits = np.array(
        [
            _fit_log_odds(toxic_gains, in_toxic_doc),
            -_fit_log_odds(ordinary_gains, ~in_toxic_doc),
        ]
    )

    unique_scores, inverse = np.unique(
        np.maximum(_compute_toxicity_scores(gains, gain_logits), 0), return_inverse=True
    )
    split_index = np.cumsum(np.bincount(inverse, np.where(is_toxic, -1, 1))).argmax()
    unique_scores = np.append(unique_scores, unique_scores[-1] + 1)
    return gain_logits, float(unique_scores[split_index : split_index + 2].mean())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    training: DictionaryTrainingConfig = DictionaryTrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on a sample of labelled documents, limited by `bound`.

    `labels` has `doc_id` and `label` (1 for toxic, 0 otherwise). Calibration uses cross-validation:
    each document is compressed with dictionaries trained on the other folds. Duplicate rows count
    once per occurrence and always share a fold. Other columns are ignored. If the sample is empty
    or lacks either class, the model classifies nothing as toxic.
    """
    with scratch_tables(docs.sparkSession) as persist:
        sample = persist(
            sample_labelled_documents(docs, labels, bound).select(
                "text",
                (col("label").cast("int") == 1).alias("toxic"),
                shard_id("text", _NUM_FOLDS).alias("fold"),
                greatest(octet_length("text"), lit(1)).alias("size"),
            )
        )
        if sample.select("toxic").distinct().count() < 2:
            return ToxicityModel(
                CompressionDictionaries(), np.zeros((2, 2 * _BASELINE_BYTES + 1)), 0.0
            )

        occurrences = _OccurrenceMatrix(sample, training)
        held_out = union_all(
            sample.filter(col("fold") == fold).select(
                "toxic",
                map_texts(occurrences.train(fold).gains, "text", "array<long>").alias(
                    "gains"
                ),
            )
            for fold in range(_NUM_FOLDS)
        ).toArrow()
    calibration = _calibrate(
        held_out["gains"].combine_chunks(), held_out["toxic"].to_numpy()
    )
    return ToxicityModel(occurrences.train(), *calibration)
