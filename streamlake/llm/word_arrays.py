"""The words of many texts at once, as numpy arrays: where they stand, their hashes, and which follow each other."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are looked at together; a longer text is looked at alone.
SLICE_BYTES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Separators(NamedTuple):
    """Bytes between words. A word does not follow the one before it across a break."""

    blanks: bytes
    breaks: bytes = b""


class Words(NamedTuple):
    """Words in the order of the texts, ``text`` being all of them in lower case with single blanks."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    follows: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, from its bytes and length."""
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _MIX
        eights = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))
        own, at = np.arange(len(lengths)), 0
        while len(own):
            left = np.minimum(lengths[own] - at, 8).astype(np.uint64)
            value = eights[self.starts[own] + at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left))
            hashes[own] = mixed(hashes[own], value)
            at += 8
            own = own[lengths[own] > at]
        return hashes


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of two, which depends on their order."""
    value = (left * np.uint64(0xBF58476D1CE4E5B9)) ^ right
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    value = (value ^ (value >> np.uint64(27))) * _MIX
    return value ^ (value >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in runs whose texts take about ``SLICE_BYTES`` together."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch[text]).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def words_of(texts: pa.Array, separators: Separators) -> Words:
    """All words of a binary column without nulls; A-Z count as a-z."""
    values = texts.to_pylist()
    data = np.frombuffer(b"\n".join([*values, b"\n" * 8]), np.uint8)
    plain = np.arange(256, dtype=np.uint8)
    plain[65:91] += 32
    plain[list(separators.blanks)] = 32
    data = plain[data]
    blank = data == 32
    doubled = np.flatnonzero(blank[1:] & blank[:-1]) + 1
    closings = np.cumsum([len(v) + 1 for v in values], dtype=np.int64) - 1
    if len(doubled):
        closings -= np.searchsorted(doubled, closings)
        data = np.delete(data, doubled)
        data = np.concatenate([data, np.full(8, 10, np.uint8)])
    breaks = np.zeros(256, bool)
    breaks[list(separators.breaks)] = True
    is_break = breaks[data]
    between = is_break | (data == 32)
    between[-8:] = True
    edges = np.flatnonzero(between[1:] != between[:-1]) + 1
    if not between[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    rows = np.searchsorted(closings, starts, "right")
    follows = np.zeros(len(starts), bool)
    follows[1:] = rows[1:] == rows[:-1]
    if separators.breaks:
        pieces = np.searchsorted(np.flatnonzero(is_break), starts)
        follows[1:] &= pieces[1:] == pieces[:-1]
    return Words(data, starts, ends, rows, follows)
