"""Word positions and hashes of whole text columns, computed on Arrow buffers with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. UTF-8 never uses those bytes inside a character, so byte positions are safe to cut at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19
# At most this many texts in a slice, so that a text's number fits beside a 52-bit hash.
SLICE_ROWS = 4000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15  # odd, so powers of it can be undone modulo 2**64


class Words(NamedTuple):
    """Words of a slice: byte ranges, 64-bit hashes, and the number of each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column without copying; nulls are empty."""
    if pa.types.is_large_string(column.type):
        kind = np.int64
    elif pa.types.is_string(column.type):
        kind = np.int32
    else:
        column, kind = column.cast(pa.string()), np.int32
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return text[at[0] : at[-1]], at - at[0]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into slices of bounded size: the rows, their text bytes and offsets."""
    for batch in batches:
        data, at = text_buffers(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(at, at[begin] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, begin + 1), begin + SLICE_ROWS, batch.num_rows)
            yield batch.slice(begin, end - begin), data[at[begin] : at[end]], at[begin : end + 1] - at[begin]
            begin = end


@cache
def byte_values(fold_case: bool) -> np.ndarray:
    """A random odd value for each byte, the same for A-Z and a-z if case is folded."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U(_STEP)) | _U(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1024), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order-sensitive 64-bit hash of ``values[start:end]`` for many ranges at once."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_STEP, len(values)), out=total[1:])
    undo = _powers_of(pow(_STEP, -1, 1 << 64), len(values) + 1)
    return mix((total[end] - total[start]) * undo[start] + (end - start).astype(np.uint64))


def find_words(data: np.ndarray, at: np.ndarray, fold_case: bool = False) -> Words:
    """All words of a slice, in order. ``fold_case`` hashes A-Z like a-z."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    cuts = at[(at > 0) & (at < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    start = np.flatnonzero(here & ~before)
    end = np.flatnonzero(here & ~after) + 1
    hashes = range_hashes(byte_values(fold_case)[data], start, end)
    return Words(start, end, hashes, np.searchsorted(start, at))


def shingle_keys(words: Words, size: int) -> np.ndarray:
    """Distinct ``size``-word shingles of each text, sorted: the text's number over a 52-bit hash.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    first, n = words.first, len(words.hash)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begin = np.arange(n)
    whole = (begin + size <= first[text + 1]) | (begin == first[text])
    begin, text = begin[whole], text[whole]
    hashes = range_hashes(words.hash, begin, np.minimum(begin + size, first[text + 1]))
    keys = hashes >> _U(12) | text.astype(np.uint64) << _U(52)
    keys.sort()
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if n else keys


def text_numbers(keys: np.ndarray) -> np.ndarray:
    """The text number of each shingle key."""
    return (keys >> _U(52)).astype(np.int64)


def strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """A string column from its bytes and offsets."""
    return pa.Array.from_buffers(
        pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.string())


def list_fields(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """A column of struct lists as the row of each element and one array per field; null is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    count = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten()
    fields = {f.name: values.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(values.type)}
    return np.repeat(np.arange(len(column)), count), fields
