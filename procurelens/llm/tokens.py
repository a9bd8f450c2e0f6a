"""Splitting whole texts into hashed tokens, many documents at a time.

A batch of texts is one contiguous byte buffer, so words, lines and their
hashes are found with a few NumPy passes over that buffer instead of a Python
loop over words.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _byte_classes(is_token, lower: bool = False) -> np.ndarray:
    """Code of each byte inside tokens, 0 for separators."""
    codes = np.array([b + 1 if is_token(b) else 0 for b in range(256)], np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


# Runs of anything but blanks (space, tab, line and page breaks).
BLANK_SEPARATED = _byte_classes(lambda b: b != 32 and not 9 <= b <= 13)
# Digits, letters and all non-ASCII characters, A-Z in lower case.
LOWER_ALPHANUMERIC = _byte_classes(
    lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128, lower=True)
LINES = _byte_classes(lambda b: b != 10)


def _power_table(kind: str, size: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < size:
        base = _BASE if kind == "up" else _BASE_INVERSE
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:
            _powers[kind] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Texts:
    """The texts of some rows: one byte buffer and the offsets of each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = (np.frombuffer(data, np.uint8) if data is not None and data.size
                else np.zeros(0, np.uint8))
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, table: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``table`` over its bytes."""
        total = np.concatenate([[0], np.cumsum(table[self.data], dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def text(self, row: int) -> str:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes().decode("utf-8")


class Tokens:
    """Maximal runs of token bytes; none reaches over the end of its text.

    ``starts`` and ``ends`` are byte positions in the buffer, ``bounds`` the
    index of each text's first token, ``hashes`` the tokens' 64-bit hashes.
    """

    def __init__(self, texts: Texts, classes: np.ndarray):
        codes = classes[texts.data]
        size = len(codes)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = codes != 0
        cut = np.zeros(size + 1, bool)
        cut[texts.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.bounds = np.searchsorted(self.starts, texts.offsets)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes * _power_table("up", size)[:size], out=self._sums[1:])
        self._down = _power_table("down", size + 1)
        self.hashes = self._hash(self.ends)

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each token (shorter ones whole)."""
        return self._hash(np.minimum(self.starts + size, self.ends))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of a byte buffer."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", len(data))[:len(data)],
              out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", len(data) + 1)[starts])


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` tokens inside one text, and their first tokens."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    combined = np.zeros(count, np.uint64)
    for step in range(width):
        combined = combined * _BASE + hashes[step:step + count]
    last = np.repeat(bounds[1:], np.diff(bounds))[:count]
    first = np.flatnonzero(np.arange(count) + width <= last)
    return mix(combined[first]), first


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``limit`` bytes (one text at least)."""
    for batch in batches:
        offsets = Texts.of(batch.column(column)).offsets
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
