"""Pack texts into byte buffers of bounded size for vectorised processing with NumPy."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from reconkit.llm.arrays import lengths_to_offsets

BUFFER_BYTES = 1 << 17
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TextBuffer:
    """A buffer of newline-terminated text parts. Only very long texts span multiple parts.

    Part ``i`` starts at ``bounds[i]`` in ``data``, and at byte ``origins[i]`` of text ``rows[i]``.
    """

    def __init__(self, parts: Sequence[tuple[int, int, bytes]]):
        rows, offsets, contents = zip(*parts)
        self.rows = np.array(rows)
        self.origins = np.array(offsets)
        self.bounds = lengths_to_offsets(
            np.array([len(content) + 1 for content in contents])
        )
        self.data = b"\n".join([*contents, b""])

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def part_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def iter_text_buffers(texts: pa.Array) -> Iterator[TextBuffer]:
    """Yield buffers covering all ``texts`` in order. Null or empty text becomes one empty part."""
    parts, size = [], 0
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        for offset, content in _split_text(text or b""):
            if parts and size + len(content) >= BUFFER_BYTES:
                yield TextBuffer(parts)
                parts, size = [], 0
            parts.append((row, offset, content))
            size += len(content) + 1
    if parts:
        yield TextBuffer(parts)


def _split_text(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Split text into parts that fit a buffer, preferring line boundaries, then word boundaries."""
    start = 0
    while len(text) - start >= BUFFER_BYTES:
        limit = start + BUFFER_BYTES - 1
        end = (
            text.rfind(b"\n", start, limit) + 1
            or text.rfind(b" ", start, limit) + 1
            or limit
        )
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class SpanHasher:
    """Compute polynomial hashes of arbitrary buffer spans from a single prefix sum."""

    def __init__(self) -> None:
        inverse = pow(_HASH_MULTIPLIER, -1, 1 << 64)
        self._powers = np.cumprod(np.full(BUFFER_BYTES, _HASH_MULTIPLIER, np.uint64))
        self._inverse_powers = np.cumprod(np.full(BUFFER_BYTES, inverse, np.uint64))
        self._sums = np.zeros(BUFFER_BYTES + 1, np.uint64)

    def load(self, values: np.ndarray) -> None:
        np.cumsum(
            values * self._powers[: len(values)], out=self._sums[1 : len(values) + 1]
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        span_hashes = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return span_hashes * np.uint64(_HASH_MULTIPLIER)
