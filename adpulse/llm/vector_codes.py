"""Vectors compressed to short codes: each part of a vector is named by the nearest entry of a small codebook.

All arithmetic is on whole numbers, so results do not depend on how rows are spread. Nearest entries are found
through a geometric near-neighbour access tree for each part. A few entries split the others among them, and
each keeps the range of its distances to every group. A vector's distances to the split entries then rule out
whole groups that can't hold its nearest entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.text_arrays import strings

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Whole-number components stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 28
# Entries that split each group of the tree.
SPLITS = 4
# Distances are square roots in double precision; this share of them is far above their rounding error.
SLACK = 1e-12


class Group(NamedTuple):
    """Split entries, the groups of the others, and each split entry's range of distances to each group."""

    splits: np.ndarray
    groups: list[Group]
    nearest: np.ndarray
    farthest: np.ndarray


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, in whole numbers."""
    return np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Group:
    """Split the entries around some that lie far apart, and each group again."""
    members = np.arange(len(entries)) if members is None else members
    splits = members[:1]
    while len(splits) < min(SPLITS, len(members)):
        apart = _squares(entries[members], entries[splits]).min(axis=1)
        apart[np.isin(members, splits)] = -1
        splits = np.append(splits, members[np.argmax(apart)])
    rest = np.setdiff1d(members, splits)
    squares = _squares(entries[rest], entries[splits])
    owner = squares.argmin(axis=1) if len(rest) else rest
    groups = [owner == k for k in range(len(splits)) if (owner == k).any()]
    distance = np.sqrt(squares)
    return Group(
        splits,
        [build_tree(entries, rest[g]) for g in groups],
        np.array([distance[g].min(axis=0) for g in groups]) * (1 - SLACK),
        np.array([distance[g].max(axis=0) for g in groups]) * (1 + SLACK),
    )


def nearest_entries(values: np.ndarray, entries: np.ndarray, tree: Group) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest entry; of equally near ones, the first."""
    best = np.full(len(values), np.iinfo(np.int64).max)
    code = np.zeros(len(values), dtype=np.int64)

    def visit(group: Group, rows: np.ndarray) -> None:
        squares = _squares(values[rows], entries[group.splits])
        for entry, square in zip(group.splits, squares.T, strict=True):
            closer = (square < best[rows]) | ((square == best[rows]) & (entry < code[rows]))
            best[rows[closer]], code[rows[closer]] = square[closer], entry
        distance = np.sqrt(squares)
        for k, below in enumerate(group.groups):
            reach = np.sqrt(best[rows])[:, None] * (1 + SLACK)
            # A group is left out only if it must be farther than the best entry: equal distances stay in.
            apart = (distance * (1 - SLACK) - reach > group.farthest[k]) | (distance * (1 + SLACK) + reach < group.nearest[k])
            inside = rows[~apart.any(axis=1)]
            if len(inside):
                visit(below, inside)

    if len(values):
        visit(tree, np.arange(len(values)))
    return code, best


def _whole_numbers(column: pa.Array, scale: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows to keep, which of them can be coded, and the components of the latter as whole numbers."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(column)), size)
    kept = column.is_valid().to_numpy(zero_copy_only=False).copy()
    kept[row[~np.isfinite(values)]] = False
    coded = kept & (size > 0 if width is None else size == width)
    coded[row[np.abs(values) >= LARGEST / scale]] = False
    whole = np.floor(values[coded[row]] * scale).astype(np.int64)
    return kept, coded, whole if width is None else whole.reshape(-1, width)


class Codebooks(NamedTuple):
    """Entries of each part, as one array of parts, entries and components."""

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code and squared distance of each part of each vector."""
        parts = np.split(whole, len(self.entries), axis=1)
        found = [nearest_entries(p, e, build_tree(e)) for p, e in zip(parts, self.entries, strict=True)]
        return np.stack([x[0] for x in found], axis=1), np.stack([x[1] for x in found], axis=1)

    def moved(self, vectors: DataFrame) -> Codebooks:
        """Replace each entry by the mean, rounded down, of the parts nearest to it."""
        parts, entries, width = self.entries.shape

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, entries, width + 1), dtype=np.int64)
            for rows in batches:
                whole = _whole_numbers(rows.column(0), self.scale, self.width)[2]
                code = self.nearest(whole)[0]
                for part, values in enumerate(np.split(whole, parts, axis=1)):
                    np.add.at(total[part], code[:, part], np.pad(values, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

        added = vectors.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")))
        total = np.zeros(parts * entries * (width + 1), dtype=object)
        for place, value in added.collect():
            total[place] = int(value)
        total = total.reshape(parts, entries, width + 1)
        count = total[:, :, -1:]
        moved = total[:, :, :-1] // np.where(count == 0, 1, count)
        return self._replace(entries=np.where(count == 0, self.entries, moved).astype(np.int64))


def fit_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> Codebooks | None:
    """Codebooks for ``vec_id, embedding``, or None if no vector can be coded.

    They start from the vectors with the smallest ids. In each round all vectors move them.
    """

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.filter(pa.array(_whole_numbers(rows.column("embedding"), scale)[1]))

    vectors = vectors.select("vec_id", "embedding")
    first = vectors.mapInArrow(usable, vectors.schema).orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    if not first:
        return None
    width = len(first[0].embedding)
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    whole = np.floor(np.array([r.embedding for r in first if len(r.embedding) == width], dtype=np.float64) * scale)
    books = Codebooks(whole.astype(np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1), scale)
    for _ in range(rounds):
        books = books.moved(vectors.select("embedding"))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id, label, code, error`` of every vector without null or non-finite components."""
    hexes = np.frombuffer("".join(f"{k:02x}" for k in range(256)).encode(), np.uint8).reshape(256, 2)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            kept, coded, whole = _whole_numbers(rows.column("embedding"), books.scale, books.width)
            code, error = books.nearest(whole)
            text = strings(hexes[code].ravel(), np.arange(len(code) + 1) * 2 * code.shape[1])
            place = pa.array(np.cumsum(coded) - 1, mask=~coded).filter(pa.array(kept))
            own = [rows.column(c).filter(pa.array(kept)) for c in ("vec_id", "label")]
            found = [text.take(place), pa.array(error.sum(axis=1)).take(place)]
            yield pa.RecordBatch.from_arrays([*own, *found], ["vec_id", "label", "code", "error"])

    types = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    vectors = vectors.select("vec_id", "label", "embedding")
    return vectors.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> DataFrame:
    """Code every vector, with the error that this costs, for itself and for all vectors of its label.

    Needs ``vec_id, embedding, label``. Returns ``vec_id, code, error, label_error, codebooks_sha256``: the code
    has two hex digits for each part, and errors are squared distances of components times ``scale``. Vectors
    that are null or hold null or non-finite components are left out. Null labels count as one label. Repeated
    rows are coded each time. Vectors of another length than that with the smallest id, or with a component of
    65,536 or more, get a null code and error. An empty table gives an empty one.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    books = fit_codebooks(vectors, parts, entries, rounds, scale)
    if books is None:
        books = Codebooks(np.zeros((parts, 1, 1), dtype=np.int64), scale)
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("own_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
