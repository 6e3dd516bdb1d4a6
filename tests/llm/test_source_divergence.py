"""Source divergence against plain counting, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from adpulse.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    """The result counted term by term in plain Python."""
    docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        usual = shares(sum((uses[lang, s] for s in names), Counter()))
        share = {s: shares(uses[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode(), o) for o in names if o != s]
            terms = [(usual[t] - share[s][t], t.encode(), t) for t in kept if uses[lang, s][t] and share[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(items, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    # Shared prefixes of all lengths, so that some prefixes are kept whose terms are not.
    stems = ["a", "Zug", "straßen", "straßenbahn", "straßenbahnhaltestelle" * 3, "日本語", "日本", "éa", "É"]
    rows = []
    for k in range(240):
        lang, source = rng.choice(["de", "fr", None]), rng.choice(["web", "news", None, "ö"])
        words = [rng.choice(stems) + rng.choice(["", "", "n", "en", f"x{rng.randrange(50)}"]) for _ in range(rng.randrange(25))]
        rows.append((k, rng.choice([" ", "1", ", "]).join(words), lang, source, "x", 1))
    odd = [(None, None, "de", "web"), (1, "", "xx", "one"), (1, "Zug", "xx", "two"), (2, "zug " * 40_000, "fr", "web")]
    return rows + [(*r, None, None) for r in odd] * 2


@pytest.mark.parametrize("min_docs", [1, 12])
def test_divergence_matches_plain_counts(spark, rows, min_docs):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = [tuple(r) for r in sd.source_divergence(docs, min_docs, top_terms=7).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, min_docs, 7)


def test_colliding_prefixes_change_nothing(spark, rows, monkeypatch):
    """A bit table so small that it keeps nearly all prefixes."""
    monkeypatch.setattr(sd, "FILTER_BITS", 6)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    assert {tuple(r) for r in sd.source_divergence(docs, 12).collect()} == expected(rows, 12, 50)


def test_counts_add_up_however_often_they_are_passed_on(monkeypatch):
    monkeypatch.setattr(sd, "HELD_ROWS", 3)
    tables = [pa.table({"key": [k % 7, 7], "n": [k, 1]}) for k in range(50)]
    found = Counter()
    for batch in sd._summed(iter(tables), ["key"]):
        found.update({r["key"]: r["n"] for r in batch.to_pylist()})
    assert found == {**{r: sum(range(r, 50, 7)) for r in range(7)}, 7: 50}


def test_no_documents_give_no_rows(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
