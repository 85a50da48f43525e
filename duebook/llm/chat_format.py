"""Render conversations as training text with a loss mask, using vectorized byte assembly.

Strings are never concatenated turn by turn. For each batch of conversations, NumPy computes segment
lengths, cumulative offsets and a scatter index, then copies markers, roles and texts directly from
their Arrow buffers into one preallocated buffer, which becomes the result column.

Control strings are escaped so that a text cannot inject a turn. The escape character is inserted
after the first character, so `</s>` becomes `<\\/s>`. If such a leading character is already
followed by the escape character, another is added, so parsing is lossless. Other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

from duebook.llm.conversations import chunk_conversations
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CHUNK_TURNS = 256
# A scatter index uses eight bytes per byte copied, so it is built in windows to limit memory use.
_WINDOW_BYTES = 1 << 20
_BUFFER_BYTES = 16 << 20
_FORMATTED_SCHEMA = "formatted string, loss_spans array<struct<start: long, end: long>>"


def _can_overlap(first: str, second: str) -> bool:
    """Return whether the second string can begin inside the first."""
    offsets = range(first == second, len(first))
    return any(
        first[i:].startswith(second) or second.startswith(first[i:]) for i in offsets
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    The control strings are these three markers plus the `reserved` strings, which are special
    tokens in other common templates. The loss mask covers the texts of the `learned_roles`, and
    also their `turn_end` if `learn_turn_end` is set.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    escape: str = "\\"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or not self.escape.isascii():
            raise ValueError("The escape must be one ASCII character.")
        for control in self.controls:
            if len(control) < 2 or not control[0].isascii() or self.escape in control:
                raise ValueError(
                    f"{control!r} must be an ASCII character and more, without the escape."
                )
        if len(set(self.markers)) < len(self.markers):
            raise ValueError("The three markers must differ.")
        for marker, control in product(self.markers, self.controls):
            if _can_overlap(marker, control) or _can_overlap(control, marker):
                raise ValueError(f"{marker!r} and {control!r} can overlap.")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    @property
    def leads(self) -> str:
        """The distinct leading characters of the control strings."""
        return "".join(sorted({control[0] for control in self.controls}))


class _ContentBuffer:
    """The raw bytes of a role or text column, with the positions that need an escape character."""

    def __init__(self, strings: pa.Array, template: ChatTemplate) -> None:
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.holes = self._holes(template)
        escape_counts = np.diff(self.holes.searchsorted(self.offsets))
        self.n_bytes = np.diff(self.offsets) + escape_counts
        self.n_chars = pc.utf8_length(strings).to_numpy() + escape_counts

    def _holes(self, template: ChatTemplate) -> np.ndarray:
        """Return the byte offsets before which an escape character must be inserted."""
        is_lead = np.zeros(len(self.data), bool)
        for lead in template.leads.encode():
            is_lead |= self.data == lead
        lead_positions = np.flatnonzero(is_lead)
        remaining_bytes = (
            self.offsets[self.offsets.searchsorted(lead_positions, "right")]
            - lead_positions
        )
        escape_positions = []
        for pattern in (
            *template.controls,
            *(lead + template.escape for lead in template.leads),
        ):
            matches = lead_positions[remaining_bytes >= len(pattern.encode())]
            for offset, byte in enumerate(pattern.encode()):
                matches = matches[self.data[matches + offset] == byte]
            escape_positions.append(matches + 1)
        return np.unique(np.concatenate(escape_positions))

    def scatter(self, out: np.ndarray, starts: np.ndarray) -> None:
        """Copy each string to its start offset in `out`, skipping one byte for each escape."""
        bounds = np.sort(np.concatenate([self.offsets, self.holes]))
        run_starts = bounds[:-1]
        rows = self.offsets[:-1].searchsorted(run_starts, "right") - 1
        row_starts = self.offsets[rows]
        escape_counts = self.holes.searchsorted(
            run_starts, "right"
        ) - self.holes.searchsorted(row_starts)
        shifts = starts[rows] - row_starts + escape_counts
        for low in range(0, len(self.data), _WINDOW_BYTES):
            high = min(low + _WINDOW_BYTES, len(self.data))
            index = np.repeat(shifts, np.diff(bounds.clip(low, high))) + np.arange(
                low, high
            )
            out[index] = self.data[low:high]


def _compute_segment_offsets(
    *lengths: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of each segment type in each turn, and the turn boundaries."""
    offsets = np.concatenate(
        [[0], np.stack(np.broadcast_arrays(*lengths), axis=1).cumsum()]
    )
    return offsets[:-1].reshape(-1, len(lengths)).T, offsets[:: len(lengths)]


def assemble_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Build the formatted text and loss spans for each list of turns. Fields must be non-null."""
    turns = conversations.flatten()
    n_conversations = len(conversations)
    list_offsets = conversations.offsets.to_numpy() - conversations.offsets[0].as_py()
    roles, texts = (
        _ContentBuffer(turns.field(name), template) for name in ("role", "text")
    )
    markers = [np.frombuffer(marker.encode(), np.uint8) for marker in template.markers]

    prefix_len, sep_len, suffix_len = map(len, markers)
    starts, bounds = _compute_segment_offsets(
        prefix_len, roles.n_bytes, sep_len, texts.n_bytes, suffix_len
    )
    buffer = pa.allocate_buffer(int(bounds[-1]))
    out = np.frombuffer(buffer, np.uint8)
    out.fill(ord(template.escape))
    for marker, positions in zip(markers, starts[::2]):
        out[positions[:, None] + np.arange(len(marker))] = marker
    roles.scatter(out, starts[1])
    texts.scatter(out, starts[3])
    formatted = pa.LargeStringArray.from_buffers(
        n_conversations, pa.py_buffer(bounds[list_offsets]), buffer
    )

    prefix_len, sep_len, suffix_len = map(len, template.markers)
    starts, bounds = _compute_segment_offsets(
        prefix_len, roles.n_chars, sep_len, texts.n_chars, suffix_len
    )
    is_learned = pc.is_in(
        turns.field("role"), pa.array(template.learned_roles, pa.string())
    )
    learned_indices = np.flatnonzero(is_learned.to_numpy(zero_copy_only=False))
    start = (starts[3] - np.repeat(bounds[list_offsets[:-1]], np.diff(list_offsets)))[
        learned_indices
    ]
    end = start + texts.n_chars[learned_indices] + suffix_len * template.learn_turn_end
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        learned_indices.searchsorted(list_offsets).astype(np.int32), spans
    )
    return formatted.cast(pa.string()), loss_spans


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with about `_BUFFER_BYTES` of text each."""
    turns = batch["turns"]
    cumulative_bytes = np.concatenate(
        [[0], pc.binary_length(turns.values.field("text")).to_numpy().cumsum()]
    )
    buffer_ids = cumulative_bytes[turns.offsets.to_numpy()[:-1]] // _BUFFER_BYTES
    for start, stop in pairwise(
        [*np.unique(buffer_ids, return_index=True)[1], len(batch)]
    ):
        yield batch.slice(start, stop - start)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_chunk_turns: int = MAX_CHUNK_TURNS,
) -> DataFrame:
    """Return the `formatted` text and `loss_spans` for each chunk of each conversation.

    A span holds the `start` and exclusive `end` of one turn in the loss mask, in code points from
    the start of its chunk. An empty text has an empty span. Concatenating the chunks in order gives
    the full conversation. Every role is rendered, and texts are never truncated. See
    `conversations.chunk_conversations` for ordering, ties, nulls and extra columns. Empty input
    produces no rows.
    """
    chunks = chunk_conversations(turns, max_chunk_turns)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            sub_batch for batch in batches for sub_batch in _split_batch(batch)
        ):
            columns = [
                sub_batch["conv_id"],
                sub_batch["piece"],
                *assemble_conversations(sub_batch["turns"], template),
            ]
            yield pa.record_batch(
                columns, ["conv_id", "piece", "formatted", "loss_spans"]
            )

    # Format whole and split conversations separately so a filter on `whole` prunes the other branch.
    def format_subset(is_whole: bool) -> DataFrame:
        subset = chunks.filter(col("whole") == is_whole).drop("whole")
        schema = (
            f"{subset.drop('turns').schema.toNullable().toDDL()}, {_FORMATTED_SCHEMA}"
        )
        return subset.mapInArrow(format_batches, schema).withColumn(
            "whole", lit(is_whole)
        )

    return format_subset(True).unionByName(format_subset(False))


def unescape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Restore the original value of an escaped role or text from a formatted conversation."""
    escaped_lead = f"([{re.escape(template.leads)}]){re.escape(template.escape)}"
    return regexp_replace(text, escaped_lead, "$1")


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text into each turn's `role` and `text`. The inverse of `format_chats`."""

    def parse_turn(body: Column) -> Column:
        parts = split(body, re.escape(template.role_end))
        role, text = (unescape(parts[i], template) for i in range(2))
        return struct(role.alias("role"), text.alias("text"))

    pattern = f"(?s){re.escape(template.turn_start)}(.*?){re.escape(template.turn_end)}"
    return transform(regexp_extract_all(formatted, lit(pattern), 1), parse_turn)


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text of each loss span in the output of `format_chats`."""

    def extract_span_text(span: Column) -> Column:
        text = substr("formatted", span["start"] + 1, span["end"] - span["start"])
        return unescape(text, template)

    return transform("loss_spans", extract_span_text)
