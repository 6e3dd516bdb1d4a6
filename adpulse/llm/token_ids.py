"""Token ids of whole text columns. Each distinct piece of text is tokenized once per Python worker.

Texts that name an added token, such as an end-of-text mark, are tokenized whole each time.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from adpulse.llm.text_arrays import byte_values, find_words, range_hashes

# Pieces that a worker remembers; beyond that it starts anew.
CACHED_PIECES = 4_000_000
_TOKENIZERS: dict[int, PieceTokenizer] = {}

_WIDE_SPACES = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def take_ranges(values: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``values[start:start + count]`` of every range, one after another."""
    before = np.cumsum(count) - count
    return values[np.arange(int(count.sum())) + np.repeat(start - before, count)]


def tokenizer_json(path: str) -> str:
    """The tokenizer file as text, to send to the executors."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), [b for b in range(33, 127) if chr(b) != "'" and not chr(b).isalnum()])


def _mark_cuts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places between an ASCII letter and an ASCII mark, where both kinds of tokenizer always cut.

    Apostrophes are no such marks, as they can belong to a contraction.
    """
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
    cuts[at[at < len(data)]] = False
    return np.flatnonzero(cuts)


def word_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of words and of the marks after them, for lower-casing tokenizers that drop white space."""
    words, cuts = find_words(data, at), _mark_cuts(data, at)
    return np.sort(np.concatenate((words.start, cuts))), np.sort(np.concatenate((words.end, cuts)))


def spaced_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges that tile each text, for byte-level tokenizers that join a space to the next word.

    A word takes the one white-space byte before it, and the rest of a run is a piece of its own; such
    tokenizers cut there as well. A text with white space beyond ASCII is a single piece.
    """
    words = find_words(data, at)
    begins = np.zeros(len(data) + 1, dtype=bool)
    text_begin = np.zeros(len(data) + 1, dtype=bool)
    text_begin[at] = True
    begins[words.start - ~text_begin[words.start]] = True
    begins[words.end] = True
    begins[_mark_cuts(data, at)] = True
    if (data >= 0xC2).any():
        text = data.tobytes()
        for space in _WIDE_SPACES:
            place = text.find(space.encode())
            while place >= 0:
                number = int(np.searchsorted(at, place, side="right")) - 1
                begins[at[number] : at[number + 1]] = False
                place = text.find(space.encode(), int(at[number + 1]))
    begins |= text_begin
    start = np.flatnonzero(begins[: len(data)])
    return start, np.append(start[1:], len(data))[: len(start)]


class PieceTokenizer:
    """A tokenizer that remembers the ids of pieces by their 64-bit hash."""

    def __init__(self, json: str, pieces) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.pieces, self.lower = pieces, pieces is word_pieces
        self.tokenizer = Tokenizer.from_str(json)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content.lower().encode() for t in added if t.content]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start = self.count = np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text. Plain ASCII words need no splitting, so they go straight to the model."""
        found: list = [None] * len(texts)
        model, rest = self.tokenizer.model, []
        for k, text in enumerate(texts):
            word = text[1:] if text[0] == " " else text
            if word.isascii() and word.isalpha():
                found[k] = [t.id for t in model.tokenize(text.lower() if self.lower else text.replace(" ", "\u0120"))]
            else:
                rest.append(k)
        encoded = self.tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False)
        for k, encoding in zip(rest, encoded, strict=True):
            found[k] = encoding.ids
        return found

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = self._encode(texts)
        count = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(count.sum()))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.start = np.insert(self.start, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.used += len(ids)

    def _whole_texts(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Numbers of the texts that name an added token: it has an id of its own and can span pieces."""
        text, found = data.tobytes().lower(), set()
        for name in self.added:
            place = text.find(name)
            while place >= 0:
                number = int(np.searchsorted(at, place, side="right")) - 1
                if place + len(name) <= at[number + 1]:
                    found.add(number)
                    place = text.find(name, int(at[number + 1]))
                else:
                    place = text.find(name, place + 1)
        return np.array(sorted(found), np.int64)

    def encode(self, data: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, each closed by ``end_id``, and where each text's ids start."""
        start, end = self.pieces(data, at)
        whole = self._whole_texts(data, at)
        if len(whole):
            others = ~np.isin(np.searchsorted(at, start, side="right") - 1, whole)
            start, end = start[others], end[others]
        keys, first, each = np.unique(
            range_hashes(byte_values(fold_case=self.lower)[data], start, end), return_index=True, return_inverse=True
        )
        if len(self.keys) + len(keys) > CACHED_PIECES:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            text = data.tobytes()
            ranges = zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)
            self._learn(keys[new], [text[a:b].decode("utf-8", "replace") for a, b in ranges])
            place = np.searchsorted(self.keys, keys)
        begin, count = self.start[place][each], self.count[place][each]
        ids = take_ranges(self.ids, begin, count)
        text_end = np.concatenate(([0], np.cumsum(count)))[np.searchsorted(start, at)]
        if len(whole):
            texts = [data[at[k] : at[k + 1]].tobytes().decode("utf-8", "replace") for k in whole]
            own = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            count = np.zeros(len(at), np.int64)
            count[whole + 1] = [len(x) for x in own]
            ids = np.insert(ids, np.repeat(text_end[whole], count[whole + 1]), np.array([i for x in own for i in x], np.uint32))
            text_end = text_end + np.cumsum(count)
        return np.insert(ids, text_end[1:], np.uint32(end_id)), text_end + np.arange(len(at))


def piece_tokenizer(json: str, pieces) -> PieceTokenizer:
    """This worker's tokenizer for a tokenizer file, kept between tasks."""
    key = hash((json, pieces.__name__))
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = PieceTokenizer(json, pieces)
    return _TOKENIZERS[key]


def checksums(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """CRC-32 of each range of ids as little-endian unsigned 32-bit integers."""
    import zlib

    raw = memoryview(np.ascontiguousarray(ids, dtype="<u4")).cast("B")
    return pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.int64())
