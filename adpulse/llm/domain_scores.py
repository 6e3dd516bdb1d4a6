"""Cross-entropy difference: how much better a target model predicts a document than a background one.

Both models are word bigrams over the whole vocabulary, counted over every document. Background counts are
scaled to the size of the target's, so that smoothing weighs alike in both. The end of a text counts as a
word, and the start of the next text follows it. So each word is as often a context as it is predicted, and
the cost of a pair depends on the counts of the pair and of its second word alone.

Pairs are therefore dealt over the cluster by their second word, with the documents that hold them. Where
they meet, they are counted, and each document's share of the loss is summed. The few words that are too
frequent for one task are dealt by pair, and their counts are known from a first pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.text_arrays import Words, find_words, mix, text_slices

# The most frequent words, whose pairs are dealt one by one.
SPREAD_WORDS = 2048
# Strength of the single-word probabilities in those of word pairs.
PRIOR = 20.0
# Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 1_000_000
# Word pairs and texts that a task gathers before it deals them; a text's number has 16 bits.
HELD_PAIRS, HELD_TEXTS = 1_000_000, 60_000
# Shares of its word pairs that a task weighs one after the other.
PARTS_PER_TASK = 2
# Bits that show which documents can be in the target: 8 MB, whatever its size.
FILTER_BITS = 1 << 26
_END, _LOW = np.uint64(1), np.uint64(0xFFFFFFFF)


def _symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text that has words, and the text of each."""
    n = np.diff(words.first)
    full = np.flatnonzero(n)
    return np.insert(words.hash, words.first[1:][full], _END), np.repeat(full, n[full] + 1)


def _chosen(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("chosen").to_numpy(zero_copy_only=False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word in all texts and in the chosen ones."""
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, n, wanted = (np.concatenate(x) for x in zip(*waiting, strict=True))
        kinds, place = np.unique(words, return_inverse=True)
        return kinds, np.bincount(place, n), np.bincount(place, wanted)

    def passed_on(words: np.ndarray, *counts: np.ndarray) -> pa.RecordBatch:
        columns = [words.view(np.int64), *(c.astype(np.int64) for c in counts)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "wanted"])

    for rows, data, at in text_slices(batches, "text"):
        symbols, text = _symbols(find_words(data, at, fold_case=True))
        kinds, place = np.unique(symbols, return_inverse=True)
        waiting.append((kinds, np.bincount(place, minlength=len(kinds)), np.bincount(place, _chosen(rows)[text], len(kinds))))
        size += len(kinds)
        if size >= 2 * HELD_WORDS:
            waiting = [merged()]
            size = len(waiting[0][0])
            if size >= HELD_WORDS:
                yield passed_on(*waiting[0])
                waiting, size = [], 0
    if waiting:
        yield passed_on(*merged())


def _blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut at ``ends`` into one binary value each."""
    offsets = (np.concatenate(([0], ends)) * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def _pairs(symbols: np.ndarray, text: np.ndarray, frequent: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """Part, key, text and count of each text's distinct word pairs.

    A key has 31 bits of the second word, whether that is a frequent word, and 32 bits of the pair.
    """
    pair = mix(symbols ^ np.concatenate(([_END], symbols[:-1])) * np.uint64(0x9E3779B97F4A7C15))
    spread = np.isin(symbols, frequent)
    key = (symbols >> np.uint64(33) << np.uint64(33)) | spread.astype(np.uint64) << np.uint64(32) | pair >> np.uint64(32)
    part = (np.where(spread, pair, symbols) & _LOW) % np.uint64(parts)
    order = np.argsort(key, kind="stable")
    key, text, part = key[order], text[order], part[order]
    first = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (text[1:] != text[:-1]))))
    return part[first].astype(np.int32), key[first], text[first], np.diff(np.append(first, len(key)))


def pair_losses(pairs: np.ndarray, words: np.ndarray, total: float, vocabulary: int, scale: float = 1.0) -> np.ndarray:
    """Bits that word pairs cost, from their counts and those of their second words."""
    single = (words * scale + 1) / (total * scale + vocabulary)
    return np.log2(words * scale + PRIOR) - np.log2(pairs * scale + PRIOR * single)


def _marked(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``docs`` with ``chosen``: whether ``target`` has their ``doc_id``.

    A join would shuffle all texts. Here only those documents are joined whose hashed id is among the target's;
    a large target fills more of the bitmap, which lets more of the others through to the join.
    """
    chosen = target.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bitmaps = chosen.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")
    )
    bitmaps = stored(bitmaps, "target-ids")
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1, F.lit(False))
    looked_up = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left")
    looked_up = looked_up.select(*docs.columns, possible.alias("_possible"))
    others = looked_up.where("not _possible").select(*docs.columns, F.lit(False).alias("chosen"))
    # A merge join at every size: its order is the same if a lost task runs again.
    joined = looked_up.where("_possible").join(chosen.withColumn("chosen", F.lit(True)).hint("merge"), "doc_id", "left")
    return others.unionByName(joined.select(*docs.columns, F.coalesce("chosen", F.lit(False)).alias("chosen")))


def score_by_domain(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Score each document by its loss per word under the target model less that under the background.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` the ``doc_id`` of the documents to resemble; the
    background is all documents. Returns one row per input row: ``doc_id, n_words, target_loss,
    background_loss, score``, in bits per word. The lower the score, the closer to the target. Texts
    that are null or have no words get null losses and score.
    """
    spark = docs.sparkSession
    docs = _marked(docs.select("doc_id", F.col("text").cast("string").alias("text")), target)
    counted = docs.select("text", "chosen").mapInArrow(_count_words, "word long, n long, wanted long")
    counts = stored(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("wanted").alias("wanted")), "word-counts")
    vocabulary, total, wanted = counts.select(F.count("*"), F.sum("n"), F.sum("wanted")).first()
    total, wanted = total or 0, wanted or 0
    top = counts.orderBy(F.desc("n"), "word").limit(SPREAD_WORDS).toPandas()
    top["word"] = top["word"].to_numpy(np.int64).view(np.uint64)
    top = top.sort_values("word")
    frequent = spark.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("word", "n", "wanted")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = PARTS_PER_TASK * tasks
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["part", "chunk", "texts", "keys", "counts", "ids"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, held, ids, sizes = TaskContext.get().partitionId() << 32, [], [], []

        def dealt() -> Iterator[pa.RecordBatch]:
            every = pa.concat_arrays(ids)
            row = pa.ListArray.from_arrays(pa.array([0, len(every)], pa.int32()), every)
            own = [pa.array([chunk % parts], pa.int32()), pa.array([chunk]), pa.array([np.concatenate(sizes).tobytes()])]
            yield pa.RecordBatch.from_arrays([*own, *[pa.nulls(1, pa.binary())] * 2, row], names)
            part, key, text, n = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(part, kind="stable")
            found, first = np.unique(part[order], return_index=True)
            ends = np.append(first[1:], len(part))[: len(found)]
            blobs = [_blobs(x[order], ends) for x in (text.astype(np.uint16), key, n.astype(np.uint32))]
            own = [pa.array(found), pa.array(np.full(len(found), chunk))]
            yield pa.RecordBatch.from_arrays([*own, *blobs, pa.nulls(len(found), row.type)], names)

        for rows, data, at in text_slices(batches, "text"):
            words = find_words(data, at, fold_case=True)
            symbols, text = _symbols(words)
            part, key, own, n = _pairs(symbols, text, frequent.value[0], parts) if len(symbols) else [np.zeros(0, np.int32)] * 4
            held.append((part, key.astype(np.uint64), own + sum(map(len, ids)), n << 1 | _chosen(rows)[own]))
            ids.append(rows.column("doc_id"))
            sizes.append(np.diff(words.first).astype(np.int64))
            if sum(len(x[0]) for x in held) >= HELD_PAIRS or sum(map(len, ids)) >= HELD_TEXTS:
                yield from dealt()
                chunk, held, ids, sizes = chunk + 1, [], [], []
        if ids:
            yield from dealt()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the pairs of each part, and sum their losses for each text."""
        held: dict[int, list] = {}
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            known = rows.column("ids").is_valid()
            yield rows.filter(known).select(["chunk", "texts", "counts", "ids"])
            others = rows.filter(pc.invert(known)).select(names[:5])
            for part, *own in zip(*(c.to_pylist() for c in others.columns), strict=True):
                held.setdefault(part, []).append(own)
        words, *word_counts = frequent.value
        words = words >> np.uint64(33) << np.uint64(1) | np.uint64(1)
        while held:
            own = held.popitem()[1]
            keys, n = (np.concatenate([np.frombuffer(x[k], t) for x in own]) for k, t in ((2, np.uint64), (3, np.uint32)))
            n, marked = (n >> 1).astype(np.int64), n & 1
            kinds, place = np.unique(keys, return_inverse=True)
            word, of_word = np.unique(kinds >> np.uint64(32), return_inverse=True)
            at = np.minimum(np.searchsorted(words, word), len(words) - 1)
            loss = []
            for counts, whole, size, scale in ((n * marked, word_counts[1], wanted, 1.0), (n, word_counts[0], total, wanted / total)):
                pairs = np.bincount(place, counts)
                single = np.where(words[at] == word, whole[at], np.bincount(of_word, pairs))
                loss.append(pair_losses(pairs, single[of_word], size, vocabulary, scale)[place] * n)
            begin = 0
            for chunk, texts, *_ in own:
                text = np.frombuffer(texts, np.uint16)
                here = slice(begin, begin + len(text))
                begin += len(text)
                found = np.stack([np.bincount(text, x[here]) for x in loss])
                before = sums.get(chunk, np.zeros((2, 0)))
                if before.shape[1] < found.shape[1]:
                    before, found = found, before
                before[:, : found.shape[1]] += found
                sums[chunk] = before
        for chunk, loss in sums.items():
            text = np.flatnonzero(loss.any(axis=0))
            own = [pa.array([chunk]), pa.array([text.astype(np.uint16).tobytes()]), pa.array([loss[:, text].astype(np.float32).tobytes()])]
            yield pa.RecordBatch.from_arrays([*own, pa.nulls(1, rows.schema.field("ids").type)], ["chunk", "texts", "counts", "ids"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up each text's losses from all parts."""
        heads, sums = {}, {}
        for rows in batches:
            for k, chunk in enumerate(rows.column("chunk").to_pylist()):
                texts = rows.column("texts")[k].as_py()
                if rows.column("ids")[k].is_valid:
                    heads[chunk] = rows.column("ids")[k].values, np.frombuffer(texts, np.int64)
                    continue
                text = np.frombuffer(texts, np.uint16)
                total = sums.setdefault(chunk, np.zeros((2, 1 << 16)))
                total[:, text] += np.frombuffer(rows.column("counts")[k].as_py(), np.float32).reshape(2, -1)
        for chunk, (ids, n) in heads.items():
            loss = sums.pop(chunk, np.zeros((2, 1 << 16)))[:, : len(n)] / (n + 1)
            values = [pa.array(x, mask=n == 0) for x in (*loss, loss[0] - loss[1])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(n), *values], ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    payload = f"chunk long, texts binary, counts binary, ids array<{kind}>"
    dealt = docs.mapInArrow(deal, f"part int, chunk long, texts binary, keys binary, counts binary, ids array<{kind}>")
    weighed = dealt.repartitionById(tasks, "part").mapInArrow(weigh, payload)
    return weighed.repartition("chunk").mapInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double, score double"
    )
