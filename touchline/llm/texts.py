"""Shared text helpers of the operators that work on Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

#: Texts are handled in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 4 << 20
#: A long text is taken apart in slices of about this many bytes.
SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_groups(
    batches: Iterator[pa.RecordBatch], text_col: str = "text", group_bytes: int = GROUP_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches cut into runs of rows of bounded text size, each with its texts as UTF-8 (null: empty)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary())
        sizes = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1])
        group = np.cumsum(sizes, dtype=np.int64) // group_bytes
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start), [t or b"" for t in column.slice(start, end - start).to_pylist()]


def words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text (runs of anything but ASCII white space), in lists of bounded size."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + SLICE_BYTES) if len(text) - start > SLICE_BYTES else None
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order; A-Z count as a-z."""
    parts = [np.fromiter(map(xxh3_64_intdigest, w), np.uint64, len(w)) for w in words(text.lower())]
    return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint64), *parts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each two neighbouring words."""
    return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
