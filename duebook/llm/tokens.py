"""Tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from duebook.llm.words import map_texts
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The byte-level BPE pre-tokenization pattern. Alternatives that need no lookahead are grouped so
# that the regex engine runs them as a single automaton.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
SPLIT_PATTERN = rf"(?:{_WORD_PATTERN})|\s+(?!\S)|\s+"

# `SPLIT_PATTERN` backtracks over whitespace and overflows the stack on very long runs of it.
_LONG_WHITESPACE_RE = re.compile(r"(\s{4096})")


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    tokens = []
    for part in _LONG_WHITESPACE_RE.split(text):
        tokens += encoding.encode_ordinary(part)
    return tokens


class Tokenizer:
    """Compute token ids and counts as Spark columns. Null and empty texts have no tokens.

    `path` is a file of base64 tokens and their ranks, and defaults to `DEFAULT_VOCABULARY` in the
    `TOKENIZER_DIR` directory. It is read on the driver and broadcast, so executors need no copy.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Give a path, or set TOKENIZER_DIR to where {DEFAULT_VOCABULARY} is."
            )
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.encoding = tiktoken.Encoding(
            vocab_path.stem,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._shared = spark.sparkContext.broadcast(self.encoding)

    def count(self, text: Column | str = "text") -> Column:
        """Return the number of tokens in each full text."""
        encoding_bc = self._shared

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(_encode(encoding_bc.value, t)) for t in texts.to_pylist()],
                pa.int64(),
            )

        return map_texts(count_tokens, text, "long")

    def ids(self, text: Column | str = "text") -> Column:
        """Return the token ids of each full text."""
        encoding_bc = self._shared

        def encode_texts(texts: pa.Array) -> pa.Array:
            encoded = [
                np.array(_encode(encoding_bc.value, t), np.int32)
                for t in texts.to_pylist()
            ]
            return pa.array(encoded, pa.list_(pa.int32()))

        return map_texts(encode_texts, text, "array<int>")
