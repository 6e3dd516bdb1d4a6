"""Language identification by prediction by partial matching over bytes.

Each language gets a variable-order context tree: counts of the byte that follows each context of up
to three bytes. A context that has not seen a byte escapes to the next shorter one, with probability
distinct / (total + distinct). Once fitted, the statistics are frozen, so the code length of a byte
depends on its context alone. It is worked out once per sequence of four bytes, and a text's code length is
a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.text_arrays import text_slices

ORDER = 3
UNDETERMINED = "und"
# About this many labelled texts per language train the trees, chosen by a hash of their ids.
TRAINING_TEXTS = 1000
# Each language's tree keeps about this many byte sequences, the most frequent ones first.
MAX_SEQUENCES = 400_000
# Code lengths that a task remembers; beyond that it starts anew.
HELD_LENGTHS = 16_000_000


def _contexts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The three bytes before each byte as one number; zeros stand before a text's start."""
    context = np.zeros(len(data), dtype=np.uint32)
    for back in range(1, ORDER + 1):
        context[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * (back - 1))
    length = np.diff(at)
    for place in range(ORDER):
        here = at[:-1][length > place] + place
        context[here] &= np.uint32((1 << 8 * place) - 1)
    return context


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, at in text_slices(batches, "text"):
        names = rows.column("lang").dictionary_encode()
        of_text = names.indices.to_numpy()
        keys = (_contexts(data, at).astype(np.int64) << 8 | data) << 16 | np.repeat(of_text, np.diff(at))
        keys, n = np.unique(keys, return_counts=True)
        lang = names.dictionary.take(pa.array(keys & 0xFFFF))
        yield pa.RecordBatch.from_arrays([lang, pa.array(keys >> 16), pa.array(n)], ["lang", "sequence", "n"])


class ContextTree:
    """One language's frozen statistics: for each order, what follows each context, as sorted keys."""

    def __init__(self, sequence: np.ndarray, n: np.ndarray) -> None:
        self.orders = []
        for order in range(ORDER + 1):
            keys, own = np.unique(sequence & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            count = np.bincount(own, n)
            contexts, own = np.unique(keys >> 8, return_inverse=True)
            distinct = np.bincount(own)
            every = np.bincount(own, count) + distinct
            self.orders.append((keys, count / every[own], contexts, distinct / every))

    def chances(self, sequence: np.ndarray) -> np.ndarray:
        """Probability of each sequence's last byte after the others, shortest context first."""
        chance = np.full(len(sequence), 1 / 256)
        for order, (keys, share, contexts, escape) in enumerate(self.orders):
            own = sequence & ((1 << 8 * (order + 1)) - 1)
            # A context that the tree does not have leaves the byte to the shorter ones.
            chance = _looked_up(contexts, escape, own >> 8, 1.0) * chance + _looked_up(keys, share, own, 0.0)
        return chance


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class ContextTrees:
    """The trees of all languages, and the code lengths of the sequences met so far."""

    def __init__(self, counts) -> None:
        self.languages = sorted(counts.lang.unique())
        self.trees = []
        for _, own in counts.groupby("lang", sort=True):
            self.trees.append(ContextTree(own.sequence.to_numpy(np.int64), own.n.to_numpy(np.float64)))
        self.forget()

    def forget(self) -> None:
        self.met, self.bits = np.zeros(0, np.int64), np.zeros((0, len(self.trees)), np.float32)

    def code_lengths(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        total = np.zeros((len(at) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(at))
        if not len(full):
            return total
        sequence = _contexts(data, at).astype(np.int64) << 8 | data
        kinds, own = np.unique(sequence, return_inverse=True)
        new = kinds[_looked_up(self.met, np.ones(len(self.met)), kinds, 0.0) == 0] if len(self.met) else kinds
        if len(new):
            if (len(self.met) + len(new)) * len(self.trees) > HELD_LENGTHS:
                self.forget()
                new = kinds
            bits = np.stack([-np.log2(tree.chances(new)) for tree in self.trees], 1).astype(np.float32)
            place = np.searchsorted(self.met, new)
            self.met, self.bits = np.insert(self.met, place, new), np.insert(self.bits, place, bits, axis=0)
        bits = self.bits[np.searchsorted(self.met, kinds)]
        total[full] = np.add.reduceat(bits[own], at[full], axis=0, dtype=np.float64)
        return total


def _frequent_sequences(counts: DataFrame) -> DataFrame:
    """Each language's most frequent sequences, as many as fit ``MAX_SEQUENCES`` whole counts at a time."""
    sizes = counts.groupBy("lang", "n").agg(F.count("*").alias("sequences")).toPandas().sort_values("n", ascending=False)
    held = sizes.groupby("lang").sequences.cumsum()
    least = sizes[(held <= MAX_SEQUENCES) | (held == sizes.sequences)].groupby("lang").n.min()
    if not len(least):
        return counts
    return counts.where(F.col("n") >= F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col("lang")])


def fit_context_trees(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> ContextTrees | None:
    """Fit one tree per ``lang`` on about ``texts_per_language`` whole texts of each; None without any."""
    labelled = labelled.where("lang is not null and text is not null")
    found = labelled.groupBy("lang").count().collect()
    if not found:
        return None
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], texts_per_language / r["count"])])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = (
        chosen.select("lang", "text")
        .mapInArrow(_count_sequences, "lang string, sequence long, n long")
        .groupBy("lang", "sequence")
        .agg(F.sum("n").alias("n"))
    )
    counts = _frequent_sequences(stored(counts, "byte-sequences")).toPandas()
    return ContextTrees(counts) if len(counts) else None


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every whole text from its bytes alone.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` also ``lang``. Returns one row per input row:
    ``doc_id, lang_pred, score``. ``lang_pred`` is the language whose tree codes the text in the fewest
    bits, and ``score`` its share of probability among all languages. A text that is null or has no letter
    gets ``und`` and score 0, as does every text if nothing is labelled. Ties go to the first name in order.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    trees = fit_context_trees(labelled.select("doc_id", "lang", F.col("text").cast("string").alias("text")))
    if trees is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = pa.array([*trees.languages, UNDETERMINED])
        for rows, data, at in text_slices(batches, "text"):
            bits = trees.code_lengths(data, at)
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            known = rows.column("letters").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    names.take(pa.array(np.where(known, best, len(trees.languages)))),
                    pa.array(np.where(known, score, 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.withColumn("letters", letters).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double"
    )
