"""How far the sources of a language differ in the terms that they use.

Only terms that enough documents hold are compared. They are found by their prefixes: a term is in no more
documents than any of its prefixes. So each pass over the texts counts the documents of longer prefixes, but
only of those whose shorter prefix was in enough documents, until every kept term is complete. Rare terms,
which are most of a vocabulary, drop out in the first passes as short hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.text_arrays import list_fields, mix, range_hashes, strings, text_slices

MIN_DOCS = 30
TOP_TERMS = 50
# Added to every count, so that a term missing from a source still has a share there.
PRIOR = 5
SHARE_UNITS = 1_000_000_000
# Bytes of the first prefixes, and how much longer they get from pass to pass.
FIRST_PREFIX, GROWTH = 6, 3
# Kept prefixes are remembered as bits of a table of this size (8 MB). Two prefixes that share a bit only
# make a later pass count more, since the last one counts whole terms.
FILTER_BITS = 26
# Distinct keys or terms that a task holds before it passes their counts on.
HELD_ROWS = 300_000
# Numbers in one block of the comparison of sources.
BLOCK_CELLS = 4_000_000

_U = np.uint64
_KEY_BITS = 52
_VALUE = np.zeros(256, dtype=np.uint8)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_VALUE[128:] = np.arange(128, 256)


class Level(NamedTuple):
    """Prefixes of up to ``length`` bytes that enough documents hold, as a bit table."""

    shorter: int
    length: int
    bits: np.ndarray


class Terms(NamedTuple):
    """Terms of a slice of texts: byte ranges of ``data``, A-Z lower-cased, and each term's text and language."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    lang: np.ndarray

    def chosen(self, which: np.ndarray) -> Terms:
        return Terms(self.data, *(x[which] for x in self[1:]))

    def keys(self, length: int) -> np.ndarray:
        """52-bit hashes of each term's language and first ``length`` bytes."""
        if length <= 8:
            size = self.end - self.start
            prefix = np.zeros(len(size), dtype=_U)
            for k in range(length):
                longer = size > k
                prefix[longer] |= self.data[self.start[longer] + k].astype(_U) << _U(8 * k)
        else:
            prefix = range_hashes(self.data.astype(_U), self.start, np.minimum(self.end, self.start + length))
        return mix(prefix ^ self.lang) >> _U(64 - _KEY_BITS)


def _lang_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of each row's language."""
    langs = column.dictionary_encode()
    known = [hashlib.blake2b(x.encode(), digest_size=8).digest() for x in langs.dictionary.to_pylist()]
    return np.frombuffer(b"".join(known), _U)[langs.indices.to_numpy()]


def _terms(rows: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> Terms:
    """All terms of a slice: runs of ASCII letters and of any characters beyond ASCII."""
    data = _VALUE[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = data > 0
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    cuts = at[(at > 0) & (at < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    start, end = np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1
    text = np.searchsorted(at, start, side="right") - 1
    return Terms(data, start, end, text, _lang_hashes(rows.column("lang"))[text])


def _in_table(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = keys >> _U(_KEY_BITS - (len(bits) * 64).bit_length() + 1)
    return bits[place >> _U(6)] >> (place & _U(63)) & _U(1) > 0


def _longer(terms: Terms, level: Level | None) -> Terms:
    """The terms that go on after a kept prefix of the last level."""
    if level is None:
        return terms
    terms = terms.chosen(terms.end - terms.start > level.length)
    return terms.chosen(_in_table(terms.keys(level.length), level.bits))


def _complete(terms: Terms, levels: list[Level]) -> Terms:
    """The terms that were kept up to their last byte."""
    size = terms.end - terms.start
    kept = np.zeros(len(size), dtype=bool)
    for level in levels:
        here = np.flatnonzero((size > level.shorter) & (size <= level.length))
        kept[here] = _in_table(terms.chosen(here).keys(level.length), level.bits)
    return terms.chosen(kept)


def _summed(tables: Iterator[pa.Table], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal keys before they leave the task, in bounded memory."""
    held, size = [], 0

    def merged() -> pa.Table:
        table = pa.concat_tables(held)
        counts = [c for c in table.column_names if c not in keys]
        total = table.group_by(keys, use_threads=False).aggregate([(c, "sum") for c in counts])
        return total.select([*keys, *(f"{c}_sum" for c in counts)]).rename_columns([*keys, *counts])

    for table in tables:
        held.append(table)
        size += len(table)
        if size >= 2 * HELD_ROWS:
            held = [merged()]
            size = len(held[0])
            if size >= HELD_ROWS:
                yield from held[0].to_batches()
                held, size = [], 0
    if held:
        yield from merged().to_batches()


def _count_prefixes(length: int, level: Level | None) -> Callable:
    """Count the documents of each prefix, and how many of its terms are longer."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[pa.Table]:
            for rows, data, at in text_slices(batches, "text"):
                terms = _longer(_terms(rows, data, at), level)
                keys = terms.keys(length)
                own = np.unique(keys | terms.text.astype(_U) << _U(_KEY_BITS)) & _U((1 << _KEY_BITS) - 1)
                open_keys = np.unique(keys[terms.end - terms.start > length])
                found, docs = np.unique(own, return_counts=True)
                longer = np.isin(found, open_keys, assume_unique=True).astype(np.int64)
                yield pa.table({"key": found.astype(np.int64), "docs": docs, "longer": longer})

        yield from _summed(tables(), ["key"])

    return count


def _count_terms(levels: list[Level]) -> Callable:
    """Count whole terms by language and source: their documents and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}

        def origins(rows: pa.RecordBatch) -> np.ndarray:
            """A number for each row's language and source; the task's terms are counted by it."""
            lang, source = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
            both = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            found, place = np.unique(both, return_inverse=True)
            names = zip(*(x.dictionary.take(pa.array(k)).to_pylist() for x, k in zip((lang, source), np.divmod(found, len(source.dictionary)), strict=True)), strict=True)
            return np.array([numbers.setdefault(name, len(numbers)) for name in names])[place]

        def tables() -> Iterator[pa.Table]:
            for rows, data, at in text_slices(batches, "text"):
                terms = _complete(_terms(rows, data, at), levels)
                edge = np.zeros(len(data) + 1, dtype=np.int8)
                edge[terms.start] = 1
                edge[terms.end] -= 1
                size = np.concatenate(([0], np.cumsum(terms.end - terms.start)))
                term = strings(terms.data[np.cumsum(edge[:-1], dtype=np.int8) > 0], size)
                own = pa.table({"text": terms.text, "term": term}).group_by(["text", "term"], use_threads=False)
                own = own.aggregate([([], "count_all")])
                origin, docs = origins(rows)[own["text"].to_numpy()], np.ones(len(own), np.int64)
                yield pa.table({"origin": origin, "term": own["term"], "docs": docs, "n": own["count_all"]})

        for batch in _summed(tables(), ["origin", "term"]):
            names = [pa.array(x, pa.string()).take(batch.column("origin")) for x in zip(*numbers, strict=True)]
            yield pa.RecordBatch.from_arrays([*names, *batch.columns[1:]], ["lang", "source", "term", "docs", "n"])

    return count


def _bit_table(keys: DataFrame) -> np.ndarray:
    """One bit for each key; the table has the same size however many keys there are."""
    place = F.shiftright("key", _KEY_BITS - FILTER_BITS)
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftright(key, {_KEY_BITS - FILTER_BITS}) & 63))")).alias("bits")
    )
    found = words.toPandas()
    bits = np.zeros(1 << FILTER_BITS - 6, dtype=_U)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(_U)
    return bits


def frequent_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Terms that at least ``min_docs`` documents of their language hold, counted by source.

    Needs ``text, lang, source`` without nulls. Returns ``lang, source, term, n, lang_n``: occurrences in the
    source and in the whole language, for sources where the term occurs.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("text", "lang")
    levels: list[Level] = []
    length, open_terms = FIRST_PREFIX, True
    while open_terms:
        last = levels[-1] if levels else None
        counted = texts.mapInArrow(_count_prefixes(length, last), "key long, docs long, longer long")
        kept = counted.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("longer").alias("longer"))
        kept = stored(kept.where(F.col("docs") >= min_docs), "kept-prefixes")
        levels.append(Level(last.length if last else 0, length, _bit_table(kept)))
        open_terms = bool(kept.where("longer > 0").limit(1).count())
        length *= GROWTH
    shared = context.broadcast(levels)
    counted = docs.select("text", "lang", "source").mapInArrow(
        lambda batches: _count_terms(shared.value)(batches), "lang string, source string, term string, docs long, n long"
    )
    # The tasks have added up their own counts: summing them again before the shuffle would only cost time.
    counted = counted.repartition("lang", "source", "term")
    counts = stored(counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "term-counts")
    whole = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    return counts.drop("docs").join(whole.where(F.col("docs") >= min_docs).drop("docs"), ["lang", "term"])


def _share(count: str, total: str) -> Column:
    """A term's smoothed share of all occurrences, as a whole number of billionths from 1."""
    return F.expr(
        f"1 + (({count} + {PRIOR}) * CAST({SHARE_UNITS} AS DECIMAL(10,0)))"
        f" div greatest(CAST({total} + {PRIOR} * n_terms AS DECIMAL(20,0)), CAST(1 AS DECIMAL(20,0)))"
    )


def _distances(shares: dict[str, tuple[pa.Array, np.ndarray]]) -> Callable:
    """Sum the differences between each two sources of a language over a batch of terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            langs = rows.column("lang").dictionary_encode()
            of_lang = langs.indices.to_numpy()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                sources, missing = shares[lang]
                own = rows.filter(pa.array(of_lang == k))
                step = max(1, BLOCK_CELLS // len(sources))
                for begin in range(0, own.num_rows, step):
                    column = own.column("sources").slice(begin, step)
                    term, fields = list_fields(column)
                    share = np.repeat(missing[:, None], len(column), axis=1)
                    share[pc.index_in(pa.array(fields["source"]), sources).to_numpy(), term] = fields["share"]
                    for source, one in zip(sources.to_pylist(), share, strict=True):
                        value = np.abs(share - one).sum(axis=1)
                        names = [pa.array([x] * len(sources), pa.string()) for x in (lang, source)]
                        yield pa.RecordBatch.from_arrays([*names, sources, pa.array(value)], ["lang", "source", "item", "value"])

    return compare


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distance of each source from the others of its language, and the terms that mark it.

    ``docs`` needs ``text, lang, source``; nulls count as empty texts and names. Returns ``lang, source, part,
    item, value, rank``. In part ``pair`` an item is another source of the language, and its value the sum of
    differences between both sources' shares of all frequent terms, in billionths. In part ``term`` it is one
    of the ``top_terms`` terms that the source uses more than the whole language does. Ranks start from 1 for
    the largest value; equal values are ranked by name. Repeated rows count each time. A language without
    frequent terms has pairs of value 0; an empty table gives no rows. The table of all sources goes to every
    task: the pairs, which are the result, are its square.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = stored(frequent_terms(docs, min_docs), "frequent-terms")
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (
        terms.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
        .groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    )
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = stored(sources.na.fill(0), "sources").withColumn("missing", _share("0", "total"))

    shares = {}
    for lang, own in sources.select("lang", "source", "missing").toPandas().groupby("lang"):
        shares[lang] = pa.array(own["source"], pa.string()), own["missing"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(shares)
    scored = terms.join(F.broadcast(sources), ["lang", "source"]).withColumns(
        {"share": _share("n", "total"), "usual": _share("lang_n", "lang_total")}
    )
    by_term = scored.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("sources"))
    distances = by_term.select("lang", "sources").mapInArrow(
        lambda batches: _distances(shared.value)(batches), "lang string, source string, item string, value long"
    )
    distances = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
    pairs = others.where("source <> item").join(distances, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    marks = scored.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(best)})
    marks = marks.withColumns({"part": F.lit("term"), "rank": F.row_number().over(best)}).where(F.col("rank") <= top_terms)
    return pairs.select(columns).unionByName(marks.select(columns))
