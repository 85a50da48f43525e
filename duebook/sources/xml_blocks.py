"""Read XML files of any size and encoding as text blocks aligned to record boundaries.

The encoding is detected per file. A large file is divided at the first record tag in each split,
and each task reads only its own byte range. That tag may be inside a comment, a CDATA section or a
processing instruction, so each block also reports its final parser state for every possible
initial state. Blocks that were split at a false record boundary are then merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from duebook.plans.lineage import materialize, spread
from duebook.plans.tasks import flat_map, register_pickle_by_value
from duebook.sources.folders import inside, resolve_file_system

register_pickle_by_value(__name__)

MAX_SPLIT_BYTES = 16 << 20
# A section that is still unclosed after this many bytes is treated as truncated.
MAX_JOINED_BYTES = 64 << 20

# Opening and closing delimiters of sections whose content is not parsed as markup.
_OPAQUE_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}
_OPENER_PATTERN = re.compile("|".join(map(re.escape, _OPAQUE_DELIMITERS)))
_CLOSERS = ("", *_OPAQUE_DELIMITERS.values())

# Codecs detectable from a file's leading bytes, widest first.
_WIDE_CODECS = ("UTF-32-LE", "UTF-32-BE", "UTF-16-LE", "UTF-16-BE")
_ENCODING_DECLARATION_PATTERN = re.compile(
    rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.:-]+)["']"""
)
_HEAD_BYTES = 1024
_SEARCH_BYTES = 1 << 16


def _detect_encoding(header: bytes) -> tuple[str, str | None]:
    """Return a file's encoding name and a codec for decoding its blocks (None if unsupported)."""
    for codec in _WIDE_CODECS:
        if header.startswith(("\N{BYTE ORDER MARK}".encode(codec), "<".encode(codec))):
            return codec[:6], codec
    declaration = _ENCODING_DECLARATION_PATTERN.match(header)
    encoding = declaration[1].decode().upper() if declaration else "UTF-8"
    try:
        return encoding, encoding if b"<?xml".decode(encoding) == "<?xml" else None
    except (LookupError, ValueError):
        return encoding, None


def _decode(content: bytes, codec: str) -> tuple[str, bool]:
    """Return the text and whether it fully decoded. Invalid bytes become NUL (illegal in XML)."""
    try:
        return content.decode(codec), True
    except UnicodeDecodeError:
        return (
            content.decode(codec, "replace").replace("\N{REPLACEMENT CHARACTER}", "\0"),
            False,
        )


def _find_next_tag(
    file: pa.NativeFile, tag: str, codec: str, start: int, stop: int
) -> int:
    """Return the byte offset of the first opening `tag` in [start, stop), or `stop` if absent."""
    variants = [f"<{tag}{delimiter}".encode(codec) for delimiter in " \t\r\n/>"]
    pattern = re.compile(b"|".join(map(re.escape, variants)))
    unit_size = len("<".encode(codec))
    for offset in range(start, stop, _SEARCH_BYTES):
        for match in pattern.finditer(
            file.read_at(_SEARCH_BYTES + len(variants[0]), offset)
        ):
            if (offset + match.start()) % unit_size == 0:
                return min(offset + match.start(), stop)
    return stop


def _find_pending_closer(text: str, closer: str) -> int | None:
    """Return the `_CLOSERS` index of the closing delimiter still pending at the end of `text`.

    `closer` is the delimiter pending at the start. Returns None if it does not occur in `text`.
    """
    if closer not in text:
        return None
    position = text.index(closer) + len(closer)
    while opener := _OPENER_PATTERN.search(text, position):
        closer = _OPAQUE_DELIMITERS[opener[0]]
        if (position := text.find(closer, opener.end())) < 0:
            return _CLOSERS.index(closer)
    return 0


def _merge_blocks(path: str, codec: str, blocks: list[dict]) -> Iterator[tuple]:
    """Merge consecutive blocks split inside a section, if it closes within `MAX_JOINED_BYTES`."""
    first = 0
    while first < len(blocks):
        last, pending = first, blocks[first]["leaves"][0]
        for index in range(first + 1, len(blocks)):
            if (
                not pending
                or blocks[index]["start"] - blocks[first]["start"] > MAX_JOINED_BYTES
            ):
                break
            if blocks[index]["leaves"][pending] is not None:
                last = index
                pending = blocks[index]["leaves"][pending]
        yield path, codec, blocks[first]["start"], blocks[last]["end"]
        first = last + 1


def read_blocks(
    listing: DataFrame, folder: str, tag: str
) -> tuple[DataFrame, DataFrame]:
    """Read each `path` in the listing as blocks that begin at a `tag` or at the start of the file.

    Returns the files with their `encoding`, and the blocks with their `path`, `start`, `body` and
    whether they were fully `decoded`. The body is null if the file is unreadable or its encoding
    is unsupported.
    """
    spark = listing.sparkSession
    file_system, root = resolve_file_system(spark, folder)
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_SPLIT_BYTES,
    )

    def read_file_metadata(path: str) -> Iterator[tuple]:
        try:
            with file_system.open_input_file(inside(root, path)) as file:
                yield path, file.size(), *_detect_encoding(file.read(_HEAD_BYTES))
        except (OSError, ValueError):
            yield path, 0, None, None

    def scan_split(path: str, codec: str, size: int, offset: int) -> Iterator[tuple]:
        stop = min(offset + split_bytes, size)
        with file_system.open_input_file(inside(root, path)) as file:
            start = _find_next_tag(file, tag, codec, offset, stop) if offset else 0
            if start < stop:
                end = _find_next_tag(file, tag, codec, stop, size)
                text, _ = _decode(file.read_at(end - start, start), codec)
                yield path, codec, start, end, [
                    _find_pending_closer(text, closer) for closer in _CLOSERS
                ]

    def read_block(
        path: str, codec: str | None, start: int, end: int
    ) -> Iterator[tuple]:
        if codec is None:
            yield path, start, None, False
            return
        with file_system.open_input_file(inside(root, path)) as file:
            yield path, start, *_decode(file.read_at(end - start, start), codec)

    file_schema = "path string, size long, encoding string, codec string"
    files = materialize(
        flat_map(
            spread(listing.select("path"), "path"), read_file_metadata, file_schema
        )
    )
    size = col("size")
    span_schema = "path string, codec string, start long, end long"
    needs_split = (size > split_bytes) & col("codec").isNotNull()
    total_bytes, has_large_files = files.agg(F.sum(size), bool_or(needs_split)).first()
    num_partitions = (
        total_bytes or 0
    ) // split_bytes + spark.sparkContext.defaultParallelism

    spans = files.filter(~needs_split).select(
        "path", "codec", lit(0).cast("long").alias("start"), size
    )
    if has_large_files:
        offsets = explode(sequence(lit(0), size - 1, lit(split_bytes))).alias("offset")
        splits = files.filter(needs_split).select("path", "codec", size, offsets)
        candidates = flat_map(
            splits.repartition(num_partitions, "path", "offset"),
            scan_split,
            f"{span_schema}, leaves array<int>",
        )
        sorted_blocks = sort_array(collect_list(struct("start", "end", "leaves")))
        spans = spans.union(
            flat_map(
                candidates.groupBy("path", "codec").agg(sorted_blocks),
                _merge_blocks,
                span_schema,
            )
        )
    block_schema = "path string, start long, body string, decoded boolean"
    blocks = flat_map(
        spans.repartition(num_partitions, "path", "start"), read_block, block_schema
    )
    return files.drop("codec"), blocks
