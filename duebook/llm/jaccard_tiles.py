"""Executor-side steps of the Jaccard join: shingling texts and joining the sets in one tile."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duebook.llm.words import (
    Terms,
    to_list_array,
    to_struct_array,
    count_distinct_terms,
    ngrams,
    row_offsets,
    split_words,
)
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

PROFILE_TYPE = "struct<size: long, digest: binary, probes: array<long>>"
LINK_SCHEMA = "left long, right long, overlap long, union long"

_BITS_PER_SHINGLE = 8
# Sample 3/8 of shingles for the corpus lookup, by hash so that every document picks the same ones.
_PROBED, _OUT_OF = 3, 8


def build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build an XOR bitmap signature for each set, as a row of 64-bit words.

    Each shingle flips the bit it hashes to. Shared shingles cancel out, so the Hamming distance
    between two rows is at most the size of their sets' symmetric difference (Sandes, Teodoro and
    Melo, 2020).
    """
    n_words = _BITS_PER_SHINGLE * int(sizes.max()) // 64 + 1
    word_index, bit_index = np.divmod(shingles % (64 * n_words), 64)
    bitmaps = np.zeros(len(sizes) * n_words, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        np.repeat(np.arange(len(sizes)) * n_words, sizes) + word_index,
        1 << bit_index,
    )
    return bitmaps.view(np.uint64).reshape(len(sizes), n_words)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links texts whose `width`-word shingle sets have at least `percent`% Jaccard similarity."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the percentage is from 1 to 100."
            )

    def _shingles(self, texts: pa.Array) -> Terms:
        words = split_words(texts).hashed()
        word_counts = np.bincount(words.rows, minlength=len(texts))
        # Pad short, non-empty texts to one full shingle.
        pad_lengths = np.where(
            word_counts > 0, np.maximum(self.width - word_counts, 0), 0
        )
        pad_rows = np.repeat(np.arange(len(texts)), pad_lengths)
        end_offsets = np.cumsum(word_counts)[pad_rows]
        padded_words = Terms(
            np.insert(words.hashes, end_offsets, 0),
            np.insert(words.rows, end_offsets, pad_rows),
        )
        hashes, rows = ngrams(padded_words, self.width)
        return count_distinct_terms(Terms(hashes.view(np.int64), rows), len(texts))[0]

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the 64-bit hashes of each text's distinct shingles, in ascending order."""
        return to_list_array(*self._shingles(texts), len(texts))

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and sampled shingles (`probes`) of each text's set."""
        hashes, rows = self._shingles(texts)
        offsets = row_offsets(rows, len(texts))
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        sample_mask = hashes & (_OUT_OF - 1) < _PROBED
        return to_struct_array(
            size=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            probes=to_list_array(hashes[sample_mask], rows[sample_mask], len(texts)),
        )

    def _enough(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def join_tile(self, tile: pa.Table, two_sided: bool, spanning: bool) -> pa.Table:
        """Find links among a tile's sets, or only between its two sides if `two_sided`.

        A pair is skipped if its sets share a `label` (already connected) or neither is `active`.
        With `spanning`, each link also merges the labels of its two sets.
        """
        ids, labels, first_side, active = (
            tile[name].to_numpy().copy()
            for name in ("set_id", "label", "first_side", "active")
        )
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        shingles = pc.list_flatten(tile["shingles"]).to_numpy()
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        signatures = build_bitmaps(shingles, sizes)

        links = []
        for i in np.flatnonzero(first_side):
            pair_mask = ~first_side if two_sided else ids > ids[i]
            candidates = np.flatnonzero(
                pair_mask & (labels != labels[i]) & (active | active[i])
            )
            total_sizes = sizes[candidates] + sizes[i]
            hamming_distances = np.bitwise_count(
                signatures[candidates] ^ signatures[i]
            ).sum(1, np.int64)
            max_overlaps = np.minimum(
                (total_sizes - hamming_distances) // 2,
                np.minimum(sizes[candidates], sizes[i]),
            )
            for j in candidates[self._enough(max_overlaps, total_sizes)]:
                if labels[j] == labels[i]:
                    continue
                overlap = _intersection_size(sets[i], sets[j])
                total_size = sizes[i] + sizes[j]
                if self._enough(overlap, total_size):
                    links.append(
                        (*sorted((ids[i], ids[j])), overlap, total_size - overlap)
                    )
                    if spanning:
                        labels[labels == labels[j]] = labels[i]
        columns = np.array(links, np.int64).reshape(-1, 4).T
        return pa.table(list(columns), names=["left", "right", "overlap", "union"])
