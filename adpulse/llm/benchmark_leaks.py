"""Search for benchmark items in documents by latent semantic retrieval.

All documents are cut into passages, whose hashed words form a TF-IDF matrix. A first pass counts how many
passages hold each word. A second one multiplies a random matrix by its Gram matrix, and a Nystrom step turns the sums into the leading singular
vectors (a randomised SVD). Passages and benchmark items are then compared by cosine in that latent
space, all items at once. Each candidate is settled on its words: by the longest common subsequence with
the item and, if the item was reworded, by its answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import Words, find_words, text_buffers, text_slices

FEATURES, RANK = 1 << 14, 64
# A passage is two neighbouring steps of words, so passages overlap by half.
STEP_WORDS = 12
STEPS_AT_ONCE = 256
# Low enough for items that keep half of their words, which a passage then shares with other text.
COSINE = 0.2
# A candidate passage must hold this share of the item passage's squared TF-IDF weight.
SHARED_WEIGHT = 0.3
# Shares of an item's words, in order, that make a leak: alone, or together with its answer.
COPIED, REWORDED = 0.8, 0.5
# Without an answer column, an item's last words stand for its answer.
ANSWER_WORDS = 5
# Items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 2000
_PARTS = 16


def _features(words: Words) -> np.ndarray:
    return (words.hash >> np.uint64(50)).astype(np.int64)


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each step of words, and its text."""
    count = -(-np.diff(words.first) // STEP_WORDS)
    text = np.repeat(np.arange(len(count)), count)
    return words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP_WORDS, text


def _step_sums(table: np.ndarray, features: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Sum of the table's rows for the words of each step."""
    end = np.append(begin[1:], len(features))
    total = np.empty((len(begin), table.shape[1]), table.dtype)
    # Few steps at a time, so that their rows stay in the processor's cache.
    for low in range(0, len(begin), STEPS_AT_ONCE):
        here = slice(low, low + STEPS_AT_ONCE)
        sums, at, stop = total[here], begin[here], end[here]
        table.take(features[at], axis=0, out=sums, mode="clip")
        rows = np.empty_like(sums)
        for step in range(1, STEP_WORDS):
            table.take(features.take(at + step, mode="clip"), axis=0, out=rows, mode="clip")
            rows[at + step >= stop] = 0
            sums += rows
    return total


def _pair_up(steps: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Passages from their steps: each step's row plus the next one's, if that is in the same text."""
    last = np.flatnonzero(text[1:] != text[:-1])
    alone = steps[last]
    steps[:-1] += steps[1:]
    steps[last] = alone
    return steps


def _random_matrix() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((FEATURES, RANK), dtype=np.float32)


def _passage_of(begin: np.ndarray, words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(words.hash))))


def _count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many passages hold each feature and, as one feature more, how many there are."""
    seen, passages = np.zeros(FEATURES, np.int64), 0
    for _, data, at in text_slices(batches, "text"):
        words = find_words(data, at, fold_case=True)
        begin = _steps(words)[0]
        held = _passage_of(begin, words) << 14 | _features(words)
        # Short numbers are sorted much faster; only a text of millions of words needs long ones.
        held = held.astype(np.int32) if len(begin) < 1 << 17 else held
        held.sort()
        new = np.append(True, held[1:] != held[:-1])[: len(held)]
        seen += np.bincount(held[new] & (FEATURES - 1), minlength=FEATURES)
        passages += len(begin)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(seen, passages))], ["feature", "n"])


def word_rarity(docs: DataFrame) -> np.ndarray | None:
    """Inverse passage frequency of each feature over all documents; None without any word."""
    counts = docs.select("text").mapInArrow(_count_passages, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found, seen = counts.toPandas(), np.zeros(FEATURES + 1)
    seen[found["feature"].to_numpy(np.int64)] = found["n"]
    return np.log((seen[-1] + 1) / (seen[:-1] + 1)) if seen[-1] else None


def _gram_products(rarity: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This partition's share of (Gram matrix x random matrix)."""
    weight = rarity.astype(np.float32)
    weighted = _random_matrix() * weight[:, None]
    product = np.zeros_like(weighted)
    for _, data, at in text_slices(batches, "text"):
        words = find_words(data, at, fold_case=True)
        begin = _steps(words)[0]
        if not len(begin):
            continue
        passage, feature = _passage_of(begin, words), _features(words)
        rows = _step_sums(weighted, feature, begin).T.astype(np.float64, order="C")
        for row, total in zip(rows, product.T, strict=True):
            total += weight * np.bincount(feature, row[passage], FEATURES)
    size = FEATURES // _PARTS
    for part in range(_PARTS):
        yield _sums(part, product[part * size : (part + 1) * size])


def _sums(part: int, product: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([product.tobytes()])], ["part", "product"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for rows in batches:
        for part, product in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(product, np.float32)
    for part, product in total.items():
        yield _sums(part, product)


def latent_space(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Map from hashed words to the latent space (IDF weights times whitened singular vectors), and the weights."""
    rarity = word_rarity(docs)
    if rarity is None:
        return np.zeros((FEATURES, RANK), np.float32), np.zeros(FEATURES)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)
    schema = "part int, product binary"
    products = docs.select("text").mapInArrow(lambda batches: _gram_products(shared.value, batches), schema)
    product = np.zeros((FEATURES, RANK))
    size = FEATURES // _PARTS
    for row in products.repartition(_PARTS, "part").mapInArrow(_add_up, schema).collect():
        own = slice(row["part"] * size, (row["part"] + 1) * size)
        product[own] = np.frombuffer(row["product"], np.float32).reshape(-1, RANK)
    random = _random_matrix().astype(np.float64)
    shift = 1e-6 * (np.linalg.norm(product) or 1)
    product += shift * random
    core = random.T @ product
    root = np.linalg.cholesky((core + core.T) / 2 + 1e-9 * np.trace(core) / RANK * np.eye(RANK))
    vectors, values, _ = np.linalg.svd(np.linalg.solve(root, product.T).T, full_matrices=False)
    return (rarity[:, None] * vectors / np.maximum(values, 1e-6 * values[0])).astype(np.float32), rarity


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-20)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, by one addition on a bit set per word of ``text``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    free = every
    for word in text.tolist():
        if hit := free & places.get(word, 0):
            free = (free + hit | free - hit) & every
    return len(item) - free.bit_count()


class Items:
    """Benchmark items as word hashes, answers and latent passages."""

    def __init__(self, ids: list, texts: list, answers: list | None, space: np.ndarray, rarity: np.ndarray) -> None:
        words = find_words(*text_buffers(pa.array(texts, pa.string())), fold_case=True)
        self.ids, first = ids, words.first
        self.words = [words.hash[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        self.answers = [w[-ANSWER_WORDS:] for w in self.words]
        if answers is not None:
            given = find_words(*text_buffers(pa.array(answers, pa.string())), fold_case=True)
            self.answers = [given.hash[a:b] for a, b in zip(given.first[:-1], given.first[1:], strict=True)]
        size = 2 * STEP_WORDS
        begins = [sorted({*range(0, max(1, len(w) - size + 1), size), max(0, len(w) - size)}) if len(w) else [] for w in self.words]
        self.item = np.repeat(np.arange(len(ids)), [len(b) for b in begins])
        features = [(w[a : a + size] >> np.uint64(50)).astype(np.int64) for w, b in zip(self.words, begins, strict=True) for a in b]
        rows = [space[f].sum(axis=0) for f in features]
        self.passages = _unit(np.array(rows, np.float32).reshape(-1, RANK)).T.copy()
        # Share of each passage's squared weight that a word has, in 255ths.
        self.weight = np.zeros((FEATURES, len(features)), np.uint16)
        for column, f in enumerate(features):
            own, weight = np.unique(f), np.bincount(f, np.square(rarity[f]), FEATURES)
            self.weight[own, column] = np.ceil(255 * weight[own] / max(weight.sum(), 1e-20))
        self.counts = [Counter(w.tolist()) for w in self.words]

    def alike(self, features: np.ndarray, begin: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Which passages hold enough of each item passage's weight in their own words."""
        return _pair_up(_step_sums(self.weight, features, begin), text) >= 255 * SHARED_WEIGHT

    def judge(self, item: int, text: np.ndarray) -> tuple[float, bool, bool]:
        """Share of the item's words found in order, whether its answer occurs, and whether it leaked."""
        own, answer, counts = self.words[item], self.answers[item], self.counts[item]
        # The words found in any order are no fewer than those in order, and are counted faster.
        if sum(counts[w] for w in counts.keys() & text.tolist()) < REWORDED * len(own):
            return 0.0, False, False
        share = common_subsequence(own, text) / len(own)
        answered = False
        if share >= REWORDED and 0 < len(answer) <= len(text):
            windows = np.lib.stride_tricks.sliding_window_view(text, len(answer))
            answered = bool((windows == answer).all(axis=1).any())
        return share, answered, share >= COPIED or (share >= REWORDED and answered)


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List the benchmark items that occur in each document, copied or reworded.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text`` and may have
    ``answer``. Returns one row per document row and leaked item: ``doc_id, item_id, cosine, word_share,
    answer_found``. Clean documents have no row. Null or empty texts and items never match. A-Z counts as
    a-z. All passages of all documents take part in the decomposition, the word counts and the search.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, cosine double, word_share double, answer_found boolean"
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    if not passes:
        return spark.createDataFrame([], schema)
    space, rarity = latent_space(docs)
    found = None
    for number in range(passes):
        own = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        answers = own["answer"].tolist() if "answer" in own else None
        items = Items(own["item_id"].astype("Int64").tolist(), own["text"].tolist(), answers, space, rarity)
        leaks = docs.mapInArrow(_search(spark.sparkContext.broadcast((space, items))), schema)
        found = leaks if found is None else found.union(leaks)
    return found


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items = shared.value
        for rows, data, at in text_slices(batches, "text"):
            words = find_words(data, at, fold_case=True)
            begin, text = _steps(words)
            if not len(begin) or not len(items.item):
                continue
            features = _features(words)
            passage = _pair_up(_step_sums(space, features, begin), text)
            cosine = _unit(passage) @ items.passages
            near = (cosine >= COSINE) & items.alike(features, begin, text)
            place, column = np.divmod(np.flatnonzero(near), near.shape[1])
            best: dict[tuple[int, int], tuple] = {}
            for p, c in zip(place.tolist(), column.tolist(), strict=True):
                key = (int(text[p]), int(items.item[c]))
                if best.get(key, (0,) * 4)[3]:
                    continue
                margin = len(items.words[key[1]])
                low = max(words.first[key[0]], begin[p] - margin)
                high = min(words.first[key[0] + 1], begin[p] + 2 * STEP_WORDS + margin)
                best[key] = (float(cosine[p, c]), *items.judge(key[1], words.hash[low:high]))
            leaks = [(*k, *v) for k, v in best.items() if v[3]]
            if leaks:
                number, item, similarity, share, answered, _ = zip(*leaks, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(number)),
                        pa.array([items.ids[i] for i in item], pa.int64()),
                        pa.array(similarity, pa.float64()),
                        pa.array(share, pa.float64()),
                        pa.array(answered),
                    ],
                    ["doc_id", "item_id", "cosine", "word_share", "answer_found"],
                )

    return search
