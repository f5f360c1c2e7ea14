"""Splitting whole columns of text into hashed words with numpy, inside Arrow batches.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. UTF-8 never uses
ASCII bytes inside a longer character, so working on bytes gives exactly the words of the text.
A word's 64-bit hash is a polynomial in its bytes with random coefficients per byte value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = (9, 10, 11, 12, 13, 32)
BLOCK_BYTES = 1 << 20  # working arrays hold this many bytes at a time, however long a text is

_random = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_POWER = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C13, dtype=np.uint64))


def byte_values(between: Iterable[int], keep_case: bool = False) -> np.ndarray:
    """What each byte adds to a word's hash: nothing for the bytes ``between`` words."""
    values = _BYTE.copy()
    if not keep_case:
        values[65:91] = values[97:123]
    values[list(between)] = 0
    return values


_VALUE = byte_values(WHITE_SPACE)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and where each text starts (one more entry at the end).

    A null counts as an empty text.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def text_parts(batch: pa.RecordBatch, column: str, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``rows`` rows and one block of text, or a single longer text."""
    ends = text_bytes(batch[column])[1]
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, at + 1), at + rows, batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a string array in order, and each text's first word's index
    (one more entry at the end)."""
    hashes, _, first = placed_words(column, _VALUE)
    return hashes, first


def placed_words(column: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes` for words told apart by ``values`` (see :func:`byte_values`), with the
    byte at which each word starts between the two."""
    data, texts = text_bytes(column)
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    filled = values[data] != 0
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    heads = texts[:-1][texts[:-1] < len(data)]
    first[heads] = filled[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.zeros(len(texts), np.int64)
    sums, at = [], 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK_BYTES)))
        low, high = starts[at], starts[end] if end < len(starts) else len(data)
        own = starts[at:end] - low
        place = np.arange(high - low) - np.repeat(own, np.diff(own, append=high - low))
        sums.append(np.add.reduceat(values[data[low:high]] * _POWER[place & 0xFFFF], own))
        at = end
    return mix(np.concatenate(sums)), starts, np.searchsorted(starts, texts)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes, and each set's first index.

    A text of fewer words has its whole sequence as its one shingle; one without words has none.
    """
    words, first = word_hashes(column)
    n = np.diff(first)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), count)
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], count) + np.repeat(first[:-1], count)
    ends = first[1:][owner]
    hashed = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        part = padded[at + k]
        part[at + k >= ends] = k + 1
        hashed = (hashed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    hashed = mix(hashed)
    order = np.lexsort((hashed, owner))
    hashed = hashed[order]
    keep = np.ones(len(hashed), bool)
    keep[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
    return hashed[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(n)))])
