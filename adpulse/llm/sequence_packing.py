"""Vector best-fit packing of tokenized documents into training sequences.

A piece needs tokens, one document place and attention work that grows with the square of its length.
All three follow from its length. So the packing is planned on the table of lengths, which has at most
``max_tokens`` rows whatever the corpus size. Lengths go from long to short. Each goes to the open
sequences whose residual capacities, less the piece's needs, have the smallest weighted norm, if every
constraint allows it. The plan then gives each piece its place by its rank among pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.text_arrays import text_slices
from adpulse.llm.token_ids import checksums, piece_tokenizer, tokenizer_json, word_pieces

MAX_TOKENS = 2048
# Ranks are counted in this many parts per length, so that a very common length is not ranked in one task.
RANK_PARTS = 256


class Capacity(NamedTuple):
    """What one sequence can hold. ``attention`` bounds the sum of squared piece lengths."""

    tokens: int = MAX_TOKENS
    documents: int = MAX_TOKENS
    attention: int = MAX_TOKENS**2


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: Capacity, weights=(1.0, 0.05, 0.05)) -> np.ndarray:
    """Place ``counts`` pieces of each length; rows of (length, first rank, per sequence, sequence, offset).

    Pieces of one length fill a run of neighbouring sequences, a fixed number in each.
    """
    limit = np.array(capacity, dtype=np.int64)
    scale = np.array(weights) / limit
    left = np.zeros((1024, 3), dtype=np.int64)  # residual capacities of each group of equal sequences
    first, size = np.zeros(1024, dtype=np.int64), np.zeros(1024, dtype=np.int64)
    groups = sequences = 0
    plan = []
    for length, count in sorted(zip(lengths.tolist(), counts.tolist(), strict=True), reverse=True):
        need = np.array([length, 1, length**2])
        if (need > limit).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        rank = 0
        while rank < count:
            rest = left[:groups] - need
            fits = np.flatnonzero((rest >= 0).all(axis=1) & (size[:groups] > 0))
            if len(fits):
                group = int(fits[np.square(rest[fits] * scale).sum(axis=1).argmin()])
                room = left[group].copy()
            else:
                group, room = -1, limit.copy()
            each = min(int((room // need).min()), count - rank)
            runs = (count - rank) // each
            if group >= 0:
                runs = min(runs, int(size[group]))
                at = int(first[group])
                first[group] += runs
                size[group] -= runs
            else:
                at, sequences = sequences, sequences + runs
            plan.append((length, rank, each, at, int(limit[0] - room[0])))
            rank += runs * each
            slot = group if group >= 0 and size[group] == 0 else groups
            if slot == len(left):
                left, first, size = (np.concatenate((x, np.zeros_like(x))) for x in (left, first, size))
            groups = max(groups, slot + 1)
            left[slot], first[slot], size[slot] = room - each * need, at, runs
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int, keep_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut only those longer than ``max_tokens``, ``end_id`` included."""
    json = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(json.value, word_pieces)
        for rows, data, at in text_slices(batches, "text"):
            ids, begin = tokenizer.encode(data, at, end_id)
            count = -(-np.diff(begin) // max_tokens)
            text = np.repeat(np.arange(rows.num_rows), count)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            start = begin[text] + piece * max_tokens
            end = np.minimum(start + max_tokens, begin[text + 1])
            columns = {
                "doc_id": rows.column("doc_id").take(pa.array(text)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start - begin[text]),
                "length": pa.array(end - start),
                "ids_crc32": checksums(ids, start, end),
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    np.append(start, len(ids)).astype(np.int32), pa.array(ids.view(np.int32))
                )
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.mapInArrow(pieces, schema + ", ids array<int>" * keep_ids)


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: Capacity = Capacity(), keep_ids: bool = False
) -> DataFrame:
    """Pack documents into as few sequences as best-fit finds, under every capacity.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty and still has its end id. Returns one row
    per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and ``ids`` on request.
    The pieces of a sequence fill it without gaps from offset 0. Rows that share a ``doc_id`` are packed
    one by one. The tokenizer must drop white space.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, end_id, capacity.tokens, keep_ids), "token-pieces")
    parts = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    counts = parts.groupBy("length", "part").agg(F.count("*").alias("n"))
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    plan = plan_sequences(lengths["length"].to_numpy(), lengths["n"].to_numpy(), capacity)
    shared = docs.sparkSession.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])
    before = Window.partitionBy("length").orderBy("part")
    ranks = counts.select("length", "part", (F.sum("n").over(before) - F.col("n")).alias("before"))
    ranked = parts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ).join(ranks, ["length", "part"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = shared.value.T
        keys = length << 44 | first
        for rows in batches:
            own = rows.column("length").to_numpy()
            rank = rows.column("before").to_numpy() + rows.column("rank").to_numpy()
            run = np.searchsorted(keys, own << 44 | rank, side="right") - 1
            number = rank - first[run]
            yield (
                rows.select(names)
                .append_column("sequence_id", pa.array(sequence[run] + number // each[run]))
                .append_column("offset", pa.array(offset[run] + number % each[run] * own))
            )

    names = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "rank", "before").mapInArrow(place, f"{schema}, sequence_id long, offset long")
