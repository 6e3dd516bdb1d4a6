"""Near-duplicate documents by HyperMinHash sketches, banding, and a check on full shingle sets.

A sketch has one bucket per hash function. A bucket keeps its smallest hash as a floating-point
number: the count of leading zeros and ten mantissa bits, 16 bits in all. Four buckets fill one
64-bit band, so the compressed sketch itself is the list of band keys. Documents that share a band
are candidates. Their Jaccard similarity is estimated from equal buckets, less the buckets expected
to be equal by chance, and every link is confirmed on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.storage import stored
from adpulse.llm.text_arrays import find_words, mix, shingle_keys, text_buffers, text_numbers, text_slices

SHINGLE_WORDS = 5
PERCENT = 75
# 30 bands of 4 buckets: a pair at similarity 0.75 shares no band with probability 1.1e-5.
BANDS, BAND_BUCKETS = 30, 4
MANTISSA_BITS = 10
# Candidates whose estimate falls this many standard errors below the limit are not compared in full.
SLACK_ERRORS = 5


def compress_minima(minima: np.ndarray) -> np.ndarray:
    """64-bit minima as 16-bit registers: leading zeros, then the bits after the leading one."""
    fraction, exponent = np.frexp(minima.astype(np.float64))
    mantissa = np.minimum((2 * fraction - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1)
    zeros = np.clip(64 - exponent, 0, 63)
    return (zeros.astype(np.uint16) << np.uint16(MANTISSA_BITS)) | np.maximum(mantissa, 0).astype(np.uint16)


def chance_of_equal_registers(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Probability that a bucket of two disjoint sets of these sizes holds the same register."""
    edges = 2.0 ** -np.arange(0, 65)
    above_a = np.exp(np.outer(n_a, np.log1p(-np.minimum(edges, 1 - 1e-16))))
    above_b = np.exp(np.outer(n_b, np.log1p(-np.minimum(edges, 1 - 1e-16))))
    return (np.diff(above_a, axis=1) * np.diff(above_b, axis=1)).sum(axis=1) / (1 << MANTISSA_BITS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = mix(np.arange(1, BANDS * BAND_BUCKETS + 1, dtype=np.uint64) << np.uint64(7)) | np.uint64(1)
    for rows, data, at in text_slices(batches, "text"):
        keys = shingle_keys(find_words(data, at, fold_case=True), SHINGLE_WORDS)
        size = np.bincount(text_numbers(keys), minlength=rows.num_rows)
        full = np.flatnonzero(size)
        registers = np.zeros((rows.num_rows, len(multipliers)), dtype=np.uint16)
        digest = np.zeros((2, rows.num_rows), dtype=np.uint64)
        if len(full):
            begin = (np.cumsum(size) - size)[full]
            hashes = mix(keys << np.uint64(12))
            minima = np.empty((len(multipliers), len(full)), dtype=np.uint64)
            for k, by in enumerate(multipliers):
                minima[k] = np.minimum.reduceat(hashes * by, begin)
            registers[full] = compress_minima(minima.T)
            digest[0, full] = np.add.reduceat(hashes, begin)
            digest[1, full] = np.add.reduceat(mix(hashes ^ multipliers[0]), begin)
        bands = pa.array(registers.view(np.int64).ravel())
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pa.array(size.astype(np.int64)),
                pa.array(digest[0].view(np.int64)),
                pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(rows.num_rows + 1, dtype=np.int32) * BANDS, bands),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep candidates whose corrected similarity estimate may still reach the limit."""
    limit, buckets = PERCENT / 100, BANDS * BAND_BUCKETS
    least = limit - SLACK_ERRORS * (limit * (1 - limit) / buckets) ** 0.5
    for rows in batches:
        if rows.num_rows:
            a, b = (
                rows.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, buckets) for c in ("bands_a", "bands_b")
            )
            chance = chance_of_equal_registers(*(rows.column(c).to_numpy() for c in ("n_a", "n_b")))
            estimate = ((a == b).mean(axis=1) - chance) / (1 - chance)
            yield rows.select(["a", "b"]).filter(pa.array(estimate >= least))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of the intersection and the union of each pair's full shingle sets."""
    for rows, data, at in text_slices(batches, "text_a"):
        a = shingle_keys(find_words(data, at, fold_case=True), SHINGLE_WORDS)
        b = shingle_keys(find_words(*text_buffers(rows.column("text_b")), fold_case=True), SHINGLE_WORDS)
        both = np.concatenate((a, b))
        both.sort()
        shared = np.bincount(text_numbers(both[1:][both[1:] == both[:-1]]), minlength=rows.num_rows)
        union = np.bincount(text_numbers(both), minlength=rows.num_rows) - shared
        yield pa.RecordBatch.from_arrays(
            [rows.column("a"), rows.column("b"), pa.array(shared), pa.array(union)], ["a", "b", "n_shared", "n_union"]
        )


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each text."""
    for rows, data, at in text_slices(batches, "text"):
        keys = shingle_keys(find_words(data, at, fold_case=True), SHINGLE_WORDS)
        shingle = (keys << np.uint64(12)).view(np.int64)
        yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(text_numbers(keys))), pa.array(shingle)], ["id", "shingle"])


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``n_shared`` and ``n_union`` of ``pairs(a, b)``, counted on whole texts."""
    for x in ("a", "b"):
        pairs = pairs.join(texts.selectExpr(f"id {x}", f"text text_{x}"), x)
    return pairs.mapInArrow(_shared, "a long, b long, n_shared long, n_union long")


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among candidate ``pairs(a, b)``: by estimate first, then on whole texts."""
    likely = pairs
    for x in ("a", "b"):
        likely = likely.join(sketches.selectExpr(f"id {x}", f"n_shingles n_{x}", f"bands bands_{x}"), x)
    compared = _compared(likely.mapInArrow(_likely, "a long, b long"), texts)
    return compared.where(f"n_union > 0 and 100 * n_shared >= {PERCENT} * n_union").select("a", "b")


def _overlap_limits(open_bands: DataFrame, texts: DataFrame) -> DataFrame:
    """What each member of ``open_bands`` can share with any other: ``id, main, in_hub, outside``.

    The hub is the member of component ``main`` with the smallest share of shingles that no other
    member has. ``in_hub`` counts the shingles a member shares with the hub, ``outside`` those it
    may share with others only. Two members share at most the smaller ``in_hub`` plus the smaller
    ``outside``.
    """
    members = open_bands.select("id", "main", "component", "n_shingles").distinct()
    own = (
        texts.join(members.select("id").distinct(), "id")
        .select("id", "text")
        .mapInArrow(_shingles, "id long, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("id").alias("id"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count("*").alias("n_own"))
    )
    members = stored(members.join(own, "id", "left").fillna(0, ["n_own"]), "open-members")
    hubs = (
        members.where("component = main")
        .groupBy("main")
        .agg(F.min(F.struct(F.col("n_own") / F.col("n_shingles"), "id")).alias("hub"))
        .select("main", F.col("hub.id").alias("hub"))
    )
    members = members.join(hubs, "main")
    shared = _compared(members.where("id <> hub").selectExpr("id a", "hub b").distinct(), texts)
    in_hub = F.coalesce("n_shared", "n_shingles")
    return members.join(shared.selectExpr("a id", "b hub", "n_shared"), ["id", "hub"], "left").select(
        "id",
        "main",
        in_hub.alias("in_hub"),
        F.greatest(F.col("n_shingles") - F.col("n_own") - in_hub, F.lit(0)).alias("outside"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest ``doc_id`` that links
    lead to, and ``kept`` marks that document. Null and empty texts have no shingles and no links. A
    row without ``doc_id`` gets no component and is kept. Rows that share a ``doc_id`` are judged
    by their own texts. A-Z counts as a-z.

    Equal shingle sets fold into one class before any comparison. Every class is first compared with
    the smallest id it shares a band with. Only classes that share a band and are still in different
    components may then be compared with each other, once for all their common bands. Before that,
    each is measured against one central member of its group. This bounds what any two of them can
    share, and pairs that cannot reach the limit are left out. So a large group costs a few comparisons
    per member, and no link between components is missed.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches"
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy(same)
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    banded = classes.select("id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    lowest = banded.groupBy("band", "key").agg(F.min(F.struct("id", "n_shingles")).alias("low"), F.max("id").alias("last"))
    members = stored(
        banded.join(lowest.where("low.id < last").select("band", "key", "low"), ["band", "key"]), "band-members"
    )
    near = "100 * least({0}, {1}) >= 75 * greatest({0}, {1})".format
    texts = stored(
        docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.first("text").alias("text")),
        "candidate-texts",
    )
    first = (
        members.where("id <> low.id")
        .where(near("n_shingles", "low.n_shingles"))
        .groupBy(F.col("id").alias("b"))
        .agg(F.min("low.id").alias("a"))
        .select("a", "b")
    )
    links = stored(_confirmed(first, classes, texts), "links")
    component = connected_components(links)
    placed = stored(
        members.join(component.withColumnRenamed("node", "id"), "id", "left").select(
            "band", "key", "id", "n_shingles", F.coalesce("component", "id").alias("component")
        ),
        "band-members",
    )
    mixed = (
        placed.groupBy("band", "key", "component")
        .agg(F.count("*").alias("n"), F.min("n_shingles").alias("least"))
        .groupBy("band", "key")
        .agg(
            F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("components"), F.min("least").alias("least")
        )
        .where("components > 1")
        .select("band", "key", F.col("main.component").alias("main"), "least")
    )
    open_bands = stored(placed.join(mixed, ["band", "key"]), "open-bands")
    limits = stored(_overlap_limits(open_bands, texts), "overlap-limits")
    # A pair reaches three quarters of its union only if 7 * shared >= 3 * (size + size).
    open_bands = (
        open_bands.join(limits, ["id", "main"])
        .where("7 * (in_hub + outside) >= 3 * (n_shingles + greatest(least, 0.75 * n_shingles))")
        .join(classes.select("id", "bands"), "id")
    )
    apart = (
        open_bands.where("component <> main")
        .alias("x")
        .join(open_bands.alias("y"), ["band", "key"])
        .where("x.component <> y.component")
        .where(near("x.n_shingles", "y.n_shingles"))
        .where(
            "7 * (least(x.in_hub, y.in_hub) + least(x.outside, y.outside)) >= 3 * (x.n_shingles + y.n_shingles)"
        )
        .where("not exists(arrays_zip(slice(x.bands, 1, band), slice(y.bands, 1, band)), z -> z['0'] = z['1'])")
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    more = stored(_confirmed(apart, classes, texts), "links")
    component = connected_components(component.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    by_set = classes.join(component.withColumnRenamed("node", "id"), "id", "left").select(
        *same, F.coalesce("component", "id").alias("component")
    )
    component_id = F.coalesce("component", "doc_id")
    return sketched.join(by_set, same, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )
