"""Removal of long passages that an earlier document already has, by relative Lempel-Ziv parsing.

The reference is the corpus itself, cut into blocks. A block is anchored at a seed: the ten-word
sequence with the smallest hash in every 50-word window that the block covers. Equal windows have
equal seeds, so equal passages are cut into equal blocks wherever they stand. The earliest document
with a block owns it. A document is parsed greedily into factors that copy whole blocks of earlier
documents. Where a factor ends inside a block, the 50-word windows of that boundary block are looked
up one by one. Words under a copied window of 50 words or more are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.text_arrays import IS_SPACE, Words, find_words, list_fields, range_hashes, strings, text_slices

WINDOW_WORDS = 50
SEED_WORDS = 10
# Seeds in a window, which is also the most windows that one block covers.
SEEDS = WINDOW_WORDS - SEED_WORDS + 1
_PLACE_BITS = np.uint64(28)


def _seed_places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each 50-word window's first word, its text, and the place of its smallest ten-word hash."""
    first, n = words.first, len(words.hash)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(np.arange(n) + WINDOW_WORDS <= first[text + 1]) if n else np.zeros(0, np.int64)
    if not len(start):
        return start, start, start
    place = np.arange(n)
    hashes = range_hashes(words.hash, place, np.minimum(place + SEED_WORDS, n))
    low = (hashes >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
    span = 1
    while 2 * span <= SEEDS:
        low = np.concatenate((np.minimum(low[:-span], low[span:]), low[len(low) - span :]))
        span *= 2
    low = np.minimum(low[start], low[start + SEEDS - span])
    return start, text[start], (low & np.uint64((1 << 28) - 1)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every text: seed, content hash, first word and number of windows."""
    for rows, data, at in text_slices(batches, "text"):
        words = find_words(data, at)
        start, text, place = _seed_places(words)
        if len(start):
            begin = np.flatnonzero(np.concatenate(([True], (np.diff(place) != 0) | (np.diff(text) != 0))))
            end = np.append(begin[1:], len(start)) - 1
            content = range_hashes(words.hash, start[begin], start[end] + WINDOW_WORDS)
            seed = range_hashes(words.hash, place[begin], place[begin] + SEED_WORDS)
            text = text[begin]
            columns = [
                rows.column("doc_id").take(pa.array(text)),
                rows.column("text_key").take(pa.array(text)),
                pa.array(seed.view(np.int64)),
                pa.array(content.view(np.int64)),
                pa.array((start[begin] - words.first[text]).astype(np.int32)),
                pa.array((end - begin + 1).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "seed", "block", "start", "windows"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the listed boundary blocks, hashed."""
    for rows, data, at in text_slices(batches, "text"):
        words = find_words(data, at)
        text, block = list_fields(rows.column("blocks"))
        step = np.arange(block["windows"].sum()) - np.repeat(np.cumsum(block["windows"]) - block["windows"], block["windows"])
        each = np.repeat(np.arange(len(text)), block["windows"])
        start = words.first[text[each]] + block["start"][each] + step
        columns = [
            pa.array(range_hashes(words.hash, start, start + WINDOW_WORDS).view(np.int64)),
            rows.column("doc_id").take(pa.array(text[each])),
            pa.array(block["block"][each]),
            pa.array(step.astype(np.int32)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "block", "step"])


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the copied windows out of the texts; kept words are joined by one space."""
    for rows, data, at in text_slices(batches, "text"):
        words = find_words(data, at)
        n = len(words.hash)
        text, copied = list_fields(rows.column("copies"))
        change = np.zeros(n + 1, dtype=np.int64)
        for step in range(SEEDS):
            start = (words.first[text] + copied["start"] + step)[copied["steps"] >> step & 1 == 1]
            np.add.at(change, start, 1)
            np.add.at(change, start + WINDOW_WORDS, -1)
        kept = np.cumsum(change[:-1]) == 0
        number = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
        left = np.bincount(number[kept], minlength=rows.num_rows)
        last = np.zeros(n, dtype=bool)
        at_kept = np.flatnonzero(kept)
        last[at_kept[np.append(np.diff(number[at_kept]) != 0, True)] if n and len(at_kept) else []] = True
        edges = np.zeros(len(data) + 2, dtype=np.int8)
        edges[words.start[kept]] += 1
        edges[(words.end + ~last)[kept]] -= 1
        keep = np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)
        length = np.concatenate(([0], np.cumsum(keep)))[at]
        columns = [
            rows.column("doc_id"),
            pa.array(np.diff(words.first)),
            pa.array(np.diff(words.first) - left),
            strings(np.where(IS_SPACE[data], np.uint8(32), data)[keep], length),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word in a 50-word window that also starts in a document with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id, n_words, n_removed, kept_text``, with the kept words joined by one space. All windows are
    judged on the input, not on what is left. A null text has no words. Rows without ``doc_id`` count as
    later than all others. Repeats within one document stay.

    Only one row per block and document is shuffled, about one for 20 words. Single windows are
    compared only for boundary blocks, and for each of them only in the document that owns it.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("doc_id", "text").alias("text_key"),
    )
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    blocks = stored(
        docs.withColumn("doc_id", order).mapInArrow(
            _blocks, "doc_id long, text_key long, seed long, block long, start int, windows int"
        ),
        "blocks",
    )
    owners = stored(
        blocks.groupBy("seed", "block").agg(
            F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("owner"), F.max("doc_id").alias("last")
        ),
        "block-owners",
    )
    shared_seeds = (
        owners.groupBy("seed")
        .agg(F.min("block").alias("a"), F.max("block").alias("b"), F.min("owner.doc_id").alias("c"), F.max("last").alias("d"))
        .where("a <> b and c < d")
        .select("seed")
    )
    boundary = (
        owners.join(shared_seeds, "seed")
        .groupBy("owner.text_key")
        .agg(F.collect_list(F.struct("block", "owner.start", "owner.windows")).alias("blocks"))
    )
    windows = stored(
        docs.withColumn("doc_id", order)
        .join(boundary, "text_key")
        .mapInArrow(_windows, "window long, doc_id long, block long, step int"),
        "boundary-windows",
    )
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    partly = (
        windows.join(earliest.where("first < last"), "window")
        .where("doc_id > first")
        .groupBy("block")
        .agg(F.bit_or(F.expr("shiftleft(1L, step)")).alias("steps"))
    )
    # Written first, so that the join below is a plain one whose hot blocks Spark can split.
    copied = stored(
        owners.select("block", F.col("owner.doc_id").alias("owner"), "last")
        .join(partly, "block", "left")
        .where("owner < last or steps is not null"),
        "copied-blocks",
    )
    copies = (
        blocks.join(copied, "block")
        .withColumn("steps", F.expr("if(doc_id > owner, shiftleft(1L, windows) - 1, steps)"))
        .where("steps <> 0")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "steps")).alias("copies"))
    )
    return docs.join(copies, "text_key", "left").mapInArrow(
        _without_copies, "doc_id long, n_words long, n_removed long, kept_text string"
    )
