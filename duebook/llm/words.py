"""Words and word n-grams of Arrow text batches, as NumPy arrays of 64-bit hashes.

A word is a run of characters other than ASCII white space. Everything here runs inside tasks, on
chunks small enough that the working arrays stay at a few dozen megabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 2_000_000


class Terms(NamedTuple):
    """Hashed terms of several texts, text by text. `rows` says which text each belongs to."""

    hashes: np.ndarray
    rows: np.ndarray


class Words(NamedTuple):
    """The words of several texts, in order, as `codes` into their distinct `spellings`."""

    spellings: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    def hashed(self, respell: Callable[[pa.Array], pa.Array] = pc.ascii_lower) -> Terms:
        """The hash of each word after `respell`, which sees every distinct word only once."""
        spelled = (
            respell(self.spellings)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
        )
        return Terms(hashes[self.codes], self.rows)


def split_words(texts: pa.Array) -> Words:
    """Split texts at white space. A null text has no words."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    rows = pc.list_parent_indices(pieces).to_numpy()
    return Words(encoded.dictionary, codes[is_word], rows[is_word])


def ngrams(words: Terms, width: int) -> Terms:
    """Every `width` consecutive words of one text as one term."""
    count = max(len(words.hashes) - width + 1, 0)
    hashes = np.full(count, width, np.uint64)
    for shift in range(width):
        hashes ^= words.hashes[shift : shift + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    within_text = words.rows[:count] == words.rows[width - 1 : width - 1 + count]
    return Terms(hashes[within_text], words.rows[:count][within_text])


def row_offsets(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Where each text's terms start, and where the last one's end."""
    return np.searchsorted(rows, np.arange(n_rows + 1))


def count_distinct_terms(terms: Terms, n_rows: int) -> tuple[Terms, np.ndarray]:
    """Each text's distinct terms in ascending order, and how often each occurs in that text."""
    hashes, rows = terms.hashes.copy(), terms.rows
    for start, end in pairwise(row_offsets(rows, n_rows).tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    firsts = np.flatnonzero(is_first)
    return Terms(hashes[firsts], rows[firsts]), np.diff(firsts, append=len(hashes))


def to_list_array(
    values: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """One Arrow list for each text."""
    return pa.ListArray.from_arrays(row_offsets(rows, n_rows).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One Arrow struct for each text."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, of about `CHUNK_BYTES` each. Nulls become empty texts."""
    texts = texts.fill_null("")
    chunk_of = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    cuts = np.flatnonzero(np.diff(chunk_of)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[start:end]


def map_texts(
    compute: Callable[[pa.Array], pa.Array], text: Column | str, returns: str
) -> Column:
    """A column with one value of type `returns` for each text, computed chunk by chunk."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(chunk) for chunk in iter_chunks(texts)])

    source = col(text) if isinstance(text, str) else text
    return arrow_udf(over_chunks, returns)(source.cast("string"))
