"""Splitting batches of texts into words, as whole arrays instead of word by word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are split at a time; a longer text is split alone.
SLICE_BYTES = 4_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of several texts, one behind another, A-Z in lower case."""

    #: Each word's place in ``distinct``.
    codes: np.ndarray
    #: The text that each word belongs to.
    texts: np.ndarray
    #: A number for each stretch without a break; two texts never share one.
    pieces: np.ndarray
    #: The different words, as UTF-8.
    distinct: pa.Array


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary word: the sum of a random value for each byte at its place."""
    offsets = _offsets(words).astype(np.int64) if len(words) else np.zeros(1, np.int64)
    sizes = np.diff(offsets)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(words) else _LOWER[:0]
    starts = offsets[:-1] - offsets[0]
    places = np.arange(len(data)) - np.repeat(starts, sizes)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mixed((places * 256 + data + 1).astype(np.uint64)), out=sums[1:])
    return mixed(sums[starts + sizes] - sums[starts])


def byte_slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes of the binary ``column``."""
    ends = _offsets(batch.column(column))[1:]
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else _offsets(batch.column(column))[0]
        rows = max(1, int(np.searchsorted(ends, before + size, "right")) - at)
        yield batch.slice(at, rows)
        at += rows


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1]


def split_words(texts: pa.Array, spaces: bytes, breaks: bytes = b"") -> Words:
    """The words of binary ``texts``: runs of bytes that are neither ``spaces`` nor ``breaks``.

    A null text has no words.
    """
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = _offsets(texts) if len(texts) else np.zeros(1, np.int32)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets.astype(np.int64) - offsets[0]
    data = _LOWER[data]
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)], kinds[list(breaks)] = 1, 2
    data_kinds = kinds[data]
    inside = data_kinds == 0
    firsts = offsets[:-1][offsets[:-1] < len(data)]

    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[firsts] = inside[firsts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[firsts[firsts > 0] - 1] = inside[firsts[firsts > 0] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1

    places = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    found = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[inside])]
    ).dictionary_encode()
    owners = np.searchsorted(offsets, starts, "right") - 1
    cuts = np.flatnonzero(data_kinds == 2) if breaks else starts[:0]
    return Words(
        found.indices.to_numpy().astype(np.int64), owners,
        np.searchsorted(cuts, starts) + owners, found.dictionary,
    )


def mixed(hashes: np.ndarray) -> np.ndarray:
    """64-bit values spread anew, each to one of its own."""
    x = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
