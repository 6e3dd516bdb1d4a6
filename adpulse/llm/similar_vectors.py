"""Links between embeddings of one label with cosine of 0.98 or more, by PCA-ordered tiles.

Vectors are rotated to their principal axes, so the first coordinates hold most of each dot product.
They are sorted by label and first coordinate and cut into tiles. Two tiles whose first coordinates are too
far apart for the limit never meet. Otherwise their leading coordinates are multiplied first. The product
of the remaining norms bounds the rest, and a pair stops as soon as it cannot reach the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.storage import stored

COSINE = 0.98
TILE_ROWS = 1024
LEADING = 16
# Pairs whose exact cosine is computed at a time.
EXACT_PAIRS = 1 << 16
TILE = "tile long, label string, low double, high double, ids binary, copies binary, vectors binary"


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes padded with zeros to ``size``; without null, non-finite or all-zero ones."""
    for rows in batches:
        column = rows.column("embedding")
        length = column.value_lengths().to_numpy().astype(np.int64)
        values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        row = np.repeat(np.arange(rows.num_rows), length)
        x = np.zeros((rows.num_rows, size))
        x[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = values
        good = np.flatnonzero(np.isfinite(x).all(axis=1) & (x != 0).any(axis=1))
        vectors = pa.array([v.tobytes() for v in x[good] + 0.0], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [rows.column("vec_id").take(pa.array(good)), rows.column("label").take(pa.array(good)), vectors],
            ["vec_id", "label", "vector"],
        )


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for rows in batches:
        if rows.num_rows:
            x = _unit(_matrix(rows.column("vector")))
            total = total + x.T @ x
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["moments"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for rows in batches:
        for moments in rows.column("moments").to_pylist():
            total = total + np.frombuffer(moments)
    if not isinstance(total, int):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["moments"])


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into tiles of one label and at most ``TILE_ROWS`` rows."""
    from pyspark import TaskContext

    number, held = TaskContext.get().partitionId() << 32, None

    def tile(rows: pa.Table) -> pa.RecordBatch:
        lead = rows.column("lead").to_numpy()
        ids, copies = (rows.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "copies"))
        vectors = b"".join(rows.column("vector").to_pylist())
        values = [number, rows.column("label")[0].as_py(), lead.min(), lead.max(), ids, copies, vectors]
        return pa.RecordBatch.from_pydict(dict(zip(("tile", "label", "low", "high", "ids", "copies", "vectors"), ([v] for v in values), strict=True)))

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        while held.num_rows:
            labels = held.column("label").to_numpy(zero_copy_only=False)
            other = np.flatnonzero(labels != labels[0])
            end = min(int(other[0]) if len(other) else held.num_rows, TILE_ROWS)
            if end == held.num_rows and end < TILE_ROWS:
                break
            yield tile(held.slice(0, end))
            number, held = number + 1, held.slice(end)
    if held is not None and held.num_rows:
        yield tile(held)


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs that reach the limit; each pair once if both tiles are the ``same``."""
    ua, ub = _unit(a), _unit(b)
    ra, rb = ua @ axes, ub @ axes
    rest = [np.sqrt(np.maximum(1 - np.square(r[:, :LEADING]).sum(axis=1), 0)) for r in (ra, rb)]
    bound = ra[:, :LEADING] @ rb[:, :LEADING].T + np.outer(*rest)
    i, j = np.nonzero(bound >= COSINE - 1e-9)
    if same:
        i, j = i[i < j], j[i < j]
    keep = []
    for begin in range(0, len(i), EXACT_PAIRS):
        part = slice(begin, begin + EXACT_PAIRS)
        x, y = a[i[part]], b[j[part]]
        squares = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", y, y)
        with np.errstate(all="ignore"):
            cosine = np.einsum("ij,ij->i", x, y) / (np.sqrt(squares[0]) * np.sqrt(squares[1]))
        wild = ~np.isfinite(cosine)
        cosine[wild] = np.einsum("ij,ij->i", ua[i[part]][wild], ub[j[part]][wild])
        keep.append(cosine >= COSINE)
    keep = np.concatenate(keep) if keep else np.zeros(0, bool)
    return i[keep], j[keep]


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """Link all pairs of embeddings with equal labels and cosine >= 0.98, in double precision.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``. Returns one row per input row: ``vec_id,
    n_links, component_id, kept``. ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks that vector.
    Vectors that are null or zero or hold null or non-finite values have no links, nor have those
    without label. Shorter vectors count as padded with zeros.

    Equal vectors fold into one row first. A pair of tiles returns a count and one component edge per
    row, never its pairs.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    if size < 1:
        return rows.select("vec_id", *alone)
    packed = stored(
        rows.where("embedding is not null and label is not null and vec_id is not null")
        .mapInArrow(lambda batches: _pack(batches, size), "vec_id long, label string, vector binary")
        .withColumn("digest", F.md5("vector")),
        "vectors",
    )
    moments = packed.select("vector").mapInArrow(_moments, "moments binary").repartition(1).mapInArrow(_add_up, "moments binary")
    moments = moments.first()
    if moments is None:
        return rows.select("vec_id", *alone)
    axes = np.linalg.eigh(np.frombuffer(moments[0]).reshape(size, size))[1][:, ::-1].copy()

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("lead", pa.array(_unit(_matrix(batch.column("vector"))) @ axes[:, 0]))

    classes = packed.groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    schema = "label string, digest string, id long, copies long, vector binary"
    classes = stored(classes.mapInArrow(leads, schema + ", lead double"), "vector-classes")
    ordered = classes.repartitionByRange("label", "lead", "id").sortWithinPartitions("label", "lead", "id")
    tiles = stored(ordered.mapInArrow(_tiles, TILE), "vector-tiles")
    places = tiles.select("tile", "label", "low", "high")
    reach = (2 - 2 * COSINE) ** 0.5 + 1e-9
    pairs = (
        places.alias("a")
        .join(places.alias("b"), "label")
        .where(f"a.tile <= b.tile and b.low <= a.high + {reach} and a.low <= b.high + {reach}")
        .select(F.col("a.tile").alias("a"), F.col("b.tile").alias("b"))
    )
    for x in ("a", "b"):
        pairs = pairs.join(tiles.selectExpr(f"tile {x}", *(f"{c} {c}_{x}" for c in ("ids", "copies", "vectors"))), x)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                same = row["a"] == row["b"]
                a, b = (np.frombuffer(row[f"vectors_{x}"]).reshape(-1, size) for x in ("a", "b"))
                i, j = linked_pairs(a, b, axes, same)
                j = j if same else j + len(a)
                names = ("a",) if same else ("a", "b")
                ids, copies = (np.concatenate([np.frombuffer(row[f"{c}_{x}"], np.int64) for x in names]) for c in ("ids", "copies"))
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                low, before = ids.copy(), None
                while before is None or (low != before).any():
                    before = low.copy()
                    np.minimum.at(low, i, low[j])
                    np.minimum.at(low, j, low[i])
                own = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array(links[own].astype(np.int64)), pa.array(low[own])], ["id", "links", "low"]
                )

    found = stored(pairs.mapInArrow(compare, "id long, links long, low long"), "vector-links")
    component = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    placed = (
        classes.select("label", "digest", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(component.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = packed.join(placed, ["label", "digest"]).select("vec_id", "n_links", "component_id")
    return (
        rows.select("vec_id")
        .join(linked.dropDuplicates(["vec_id"]), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
