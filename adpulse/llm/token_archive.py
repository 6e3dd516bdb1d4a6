"""Token ids of a corpus in a grammar-compressed file format with random access.

Documents are written in ascending id order, in blocks of about a million ids. Re-Pair compresses each
block by itself: the most frequent pairs of neighbouring symbols become new symbols, again and again.
A block stores the pair behind each new symbol and the number of ids it expands to. So the ids of any
range are found by summing lengths, and only the symbols under that range are expanded.

Files are Parquet, one row per block: ``block`` in document order, ``doc_ids``, ``starts`` (each document's
first id within the block, and the block's length), and the little-endian arrays ``rules`` (uint32 pairs),
``lengths`` (uint32) and ``symbols`` (uint16 if every symbol fits, else uint32).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import text_slices
from adpulse.llm.token_ids import checksums, piece_tokenizer, spaced_pieces, take_ranges, tokenizer_json

BLOCK_IDS = 1_000_000
ROUNDS, PAIRS_PER_ROUND, LEAST_COUNT = 5, 3000, 8
_SLOTS = 20
SCHEMA = (
    "block long, doc_ids array<long>, starts array<long>, first_symbol long, rules binary, lengths binary, symbols binary"
)


def _slots(pairs: np.ndarray) -> np.ndarray:
    """A table slot for each pair, from the top bits of a product."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int64)


def re_pair(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Compress ids to symbols and rules; symbol ``first_symbol + i`` stands for the pair ``rules[i]``.

    Each round replaces the most frequent pairs from left to right, until no pair is frequent.
    """
    symbols, rules = ids.astype(np.uint64), np.zeros((0, 2), np.uint64)
    for _ in range(ROUNDS):
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        kinds, counts = np.unique(pairs, return_counts=True)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        often = often[np.argsort(-counts[often], kind="stable")[:PAIRS_PER_ROUND]]
        if not len(often):
            break
        slot = _slots(kinds[often])
        # Two frequent pairs in one slot: the less frequent one waits for the next round.
        chosen = often[np.sort(np.unique(slot, return_index=True)[1])]
        slot = _slots(kinds[chosen])
        table = np.full(1 << _SLOTS, np.uint64(2**64 - 1))
        table[slot] = kinds[chosen]
        symbol = np.zeros(1 << _SLOTS, np.uint64)
        symbol[slot] = np.arange(first_symbol + len(rules), first_symbol + len(rules) + len(chosen))
        own = _slots(pairs)
        at = np.flatnonzero(table[own] == pairs)
        new_run = np.concatenate(([True], np.diff(at) > 1))
        run_begin = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run_begin) % 2 == 0]
        symbols[at] = symbol[own[at]]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate((rules, np.stack((kinds[chosen] >> np.uint64(32), kinds[chosen] & np.uint64(0xFFFFFFFF)), 1)))
    return symbols, rules


def _expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule stands for; one pass more for each level of nesting."""
    size, before = np.ones(first_symbol + len(rules), np.int64), None
    while before is None or (size != before).any():
        before = size.copy()
        size[first_symbol:] = before[rules.astype(np.int64)].sum(axis=1)
    return size[first_symbol:]


def read_ids(block: dict, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a block, expanding only the symbols that hold them."""
    base = block["first_symbol"]
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    lengths = np.frombuffer(block["lengths"], "<u4").astype(np.int64)
    wide = len(rules) + base > 1 << 16
    symbols = np.frombuffer(block["symbols"], "<u4" if wide else "<u2")
    size = np.concatenate((np.ones(base, np.int64), lengths))
    place = np.concatenate((np.arange(base), base + np.cumsum(lengths) - lengths))
    ends = np.cumsum(size[symbols])
    a = int(np.searchsorted(ends, first, side="right"))
    b = int(np.searchsorted(ends, last, side="left")) + 1
    symbols, skipped = symbols[a:b], int(ends[a - 1]) if a else 0
    ids = take_ranges(_expansions(rules, base), place[symbols], size[symbols])
    return ids[first - skipped : last - skipped]


def _expansions(rules: np.ndarray, base: int) -> np.ndarray:
    """Every plain id, then the ids behind every rule, one after another."""
    symbols = np.arange(base, base + len(rules))
    while (rule := symbols >= base).any():
        at = np.cumsum(rule + 1) - (rule + 1)
        wider = np.empty(len(symbols) + int(rule.sum()), np.int64)
        pair = rules[symbols[rule] - base]
        wider[at[~rule]] = symbols[~rule]
        wider[at[rule]], wider[at[rule] + 1] = pair[:, 0], pair[:, 1]
        symbols = wider
    return np.concatenate((np.arange(base), symbols)).astype(np.uint32)


def write_token_archive(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize whole texts with a byte-level tokenizer and write them in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``. A null text is empty; each document ends with ``end_id``. Rows
    without ``doc_id`` come first; rows that share one are written next to each other.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    json = tokenizer_json(tokenizer_path)
    first_symbol = Tokenizer.from_str(json).get_vocab_size(with_added_tokens=True)
    shared = spark.sparkContext.broadcast(json)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def block(number: int, parts: list) -> pa.RecordBatch:
        ids = np.concatenate([p[1] for p in parts])
        length = np.concatenate([p[2] for p in parts])
        symbols, rules = re_pair(ids, first_symbol)
        narrow = first_symbol + len(rules) <= 1 << 16
        row = {
            "block": number,
            "doc_ids": [i for p in parts for i in p[0]],
            "starts": np.concatenate(([0], np.cumsum(length))).tolist(),
            "first_symbol": first_symbol,
            "rules": rules.astype("<u4").tobytes(),
            "lengths": _expansion_lengths(rules, first_symbol).astype("<u4").tobytes(),
            "symbols": symbols.astype("<u2" if narrow else "<u4").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=BLOCK)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = piece_tokenizer(shared.value, spaced_pieces)
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for rows, data, at in text_slices(batches, "text"):
            ids, begin = tokenizer.encode(data, at, end_id)
            parts.append((rows.column("doc_id").to_pylist(), ids, np.diff(begin)))
            held += len(ids)
            if held >= BLOCK_IDS:
                yield block(number, parts)
                number, parts, held = number + 1, [], 0
        if parts:
            yield block(number, parts)

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, SCHEMA).write.parquet(path)


BLOCK = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
        ("first_symbol", pa.int64()),
        ("rules", pa.binary()),
        ("lengths", pa.binary()),
        ("symbols", pa.binary()),
    ]
)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for i in range(rows.num_rows):
            block = {name: rows.column(name)[i].as_py() for name in rows.schema.names}
            starts = np.array(block["starts"])
            ids = read_ids(block, 0, int(starts[-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block["block"]] * (len(starts) - 1), pa.int64()),
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(starts[:-1]),
                    pa.array(np.diff(starts)),
                    checksums(ids, starts[:-1], starts[1:]),
                ],
                ["block", "doc_id", "at", "n_tokens", "ids_crc32"],
            )


def archived_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back: ``doc_id, start, n_tokens, ids_crc32`` per document, from its decoded ids.

    ``start`` counts the ids of all documents before it. Running totals are taken over blocks
    within each writing task and then over those tasks, never over documents.
    """
    archive = spark.read.schema(SCHEMA).parquet(path)
    part = F.shiftright("block", 32)
    sizes = archive.select("block", part.alias("part"), F.element_at("starts", -1).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    before = sizes.withColumn("inside", inside).join(earlier, "part").select("block", (F.col("inside") + F.col("earlier")).alias("before"))
    found = archive.mapInArrow(_documents, "block long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(before, "block").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
