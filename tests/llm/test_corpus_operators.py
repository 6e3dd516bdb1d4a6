"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adpulse.llm import benchmark_leaks, domain_scores, language_id, token_archive
from adpulse.llm.archive_fixity import audit_replicas, warc_records
from adpulse.llm.benchmark_leaks import find_benchmark_leaks
from adpulse.llm.domain_scores import score_by_domain
from adpulse.llm.language_id import identify_languages
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.page_text import extract_page_text, visible_text
from adpulse.llm.repeated_passages import remove_repeated_passages
from adpulse.llm.sequence_packing import Capacity, pack_sequences, plan_sequences
from adpulse.llm.similar_vectors import similar_vectors
from adpulse.llm.text_arrays import find_words, text_buffers
from adpulse.llm.token_ids import PieceTokenizer, spaced_pieces, tokenizer_json, word_pieces

DOCS = "doc_id long, text string, lang string, n_words string, bands int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, and rows with nulls, blanks and long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé,T") for _ in range(rng.randint(1, 4)))
    base = [[word() for _ in range(rng.randint(60, 200))] for _ in range(12)]
    passage = [word() for _ in range(70)]
    texts = []
    for k in range(60):
        text = list(base[k % 12])
        for _ in range(k // 12 * 2):
            text[rng.randrange(len(text))] = word()
        if k % 5 == 0:
            text[20:20] = passage
        texts.append(" ".join(text) if k % 7 else "\n\t" + "  ".join(text) + " ")
    texts += [None, "", "   ", "a", "A", "a b c d", "a b c d", "... !!", "x " * 30_000]
    return [(k, t, None if k % 9 == 0 else "xx", None, 1) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def components(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


@pytest.fixture(scope="module")
def template_rows():
    """Invented copies of one text, with none to many words replaced: 95 of 160 link to no other."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    rows = []
    for k in range(160):
        text = [f"x{rng.randrange(40)}" if rng.random() < k % 16 / 200 else w for w in base]
        rows.append((k, " ".join(text), None, None, 1))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("table", ["rows", "template_rows"])
def test_near_duplicates_match_all_pairs(spark, request, table):
    rows = request.getfixturevalue(table)
    sets = {}
    for k, text, *_ in rows:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    low = components(sets, links)
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert found == {k: (len(s), low[k], low[k] == k) for k, s in sets.items()}


def test_repeated_passages_match_all_windows(rows, docs):
    first, texts = {}, {k: words_of(t) for k, t, *_ in rows}
    for k, w in texts.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), k)
    expected = {}
    for k, w in texts.items():
        kept = [True] * len(w)
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] < k:
                kept[i : i + 50] = [False] * 50
        expected[k] = (len(w), kept.count(False), " ".join(x for x, y in zip(w, kept, strict=True) if y))
    found = {r.doc_id: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((6, 8))
    vectors = [(centre[k % 6] + rng.normal(0, 0.12, 8)).tolist() for k in range(90)]
    vectors[10] = vectors[4]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(k, v, k % 2 if k % 11 else None) for k, v in enumerate(vectors + odd)]
    good = {k: np.array(v) for k, v, label in rows[:90] if label is not None}
    label = {k: x for k, _, x in rows}
    links = [
        (a, b)
        for a in good
        for b in good
        if a < b and label[a] == label[b] and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= 0.98
    ]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    low = components([r[0] for r in rows], links)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: tuple(r)[1:] for r in similar_vectors(table).collect()} == {
        k: (count[k], low[k], low[k] == k) for k, _, _ in rows
    }
    assert links


@pytest.mark.parametrize(("name", "end_id"), [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 0)])
def test_token_ids_round_trip(spark, rows, docs, scratch, name, end_id):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    plain = Tokenizer.from_file(path)
    ids = {k: np.array([*plain.encode(t or "", add_special_tokens=False).ids, end_id], "<u4") for k, t, *_ in rows}
    crc = lambda x: zlib.crc32(x.tobytes())
    if end_id == 2:
        token_archive.write_token_archive(docs, f"{scratch}/archive", path, end_id)
        found = {r.doc_id: tuple(r)[1:] for r in token_archive.archived_documents(spark, f"{scratch}/archive").collect()}
        start, expected = 0, {}
        for k in sorted(ids):
            expected[k] = (start, len(ids[k]), crc(ids[k]))
            start += len(ids[k])
        assert found == expected
        return
    found = pack_sequences(docs, path, end_id, keep_ids=True).collect()
    pieces = {(k, p // 2048): x[p : p + 2048] for k, x in ids.items() for p in range(0, len(x), 2048)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32, r.ids) for r in found} == {
        (k, p): (p * 2048, len(x), crc(x), x.tolist()) for (k, p), x in pieces.items()
    }
    places = defaultdict(list)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(places) <= -(-sum(map(len, pieces.values())) // 2048) + 1


@pytest.mark.parametrize(("name", "pieces"), [("byte_bpe_50k.json", spaced_pieces), ("word_bpe_49k.json", word_pieces)])
def test_names_of_added_tokens_get_their_own_ids(name, pieces):
    """The texts are made up for the test."""
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    texts = ["a b", "see <|endoftext|> here", "", "See <|ENDOFTEXT|> here", "<|startoftext|>x<|endoftext|>", "x <|endof", "text|> y", "a b"]
    plain = Tokenizer.from_file(path)
    expected = [[*plain.encode(t, add_special_tokens=False).ids, 7] for t in texts]
    data, at = text_buffers(pa.array(texts))
    ids, begin = PieceTokenizer(tokenizer_json(path), pieces).encode(data, at, 7)
    assert [ids[a:b].tolist() for a, b in zip(begin[:-1], begin[1:], strict=True)] == expected
    assert plain.token_to_id("<|endoftext|>") in expected[1]


def test_archive_reads_any_range():
    rng = np.random.default_rng(1)
    ids = rng.choice(50, 20_000, p=np.full(50, 0.02)).astype(np.uint32)
    ids[5000:9000] = np.tile(ids[:40], 100)
    symbols, rules = token_archive.re_pair(ids, 50_257)
    lengths = token_archive._expansion_lengths(rules, 50_257)
    block = {"first_symbol": 50_257, "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes()}
    block["symbols"] = symbols.astype("<u2").tobytes()
    assert len(symbols) < len(ids) * 0.8
    for a, b in [(0, 20_000), (0, 1), (4990, 5013), (8999, 9001), (19_999, 20_000)]:
        assert (token_archive.read_ids(block, a, b) == ids[a:b]).all()


def test_every_capacity_holds():
    lengths, counts = np.array([5, 20, 37, 60, 100]), np.array([400, 100, 31, 7, 3])
    capacity = Capacity(tokens=100, documents=6, attention=5000 + 5000)
    held = defaultdict(list)
    for length, first, each, sequence, offset in plan_sequences(lengths, counts, capacity).tolist():
        last = min([f for n, f, *_ in plan_sequences(lengths, counts, capacity).tolist() if n == length and f > first], default=counts[lengths == length][0])
        for rank in range(int(last) - first):
            held[sequence + rank // each].append((offset + rank % each * length, length))
    assert sum(map(len, held.values())) == counts.sum()
    for own in held.values():
        sizes = [n for _, n in own]
        assert sum(sizes) <= 100 and len(sizes) <= 6 and sum(n * n for n in sizes) <= 10_000
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    found = identify_languages(docs, docs.where(~held_out)).join(docs.where(held_out), "doc_id").where("lang is not null")
    right, known = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum((F.col("lang_pred") != "und").cast("int"))).first()
    assert right >= 0.97 * known > 200


def test_odd_texts_have_no_language(docs):
    found = {r.doc_id: r for r in identify_languages(docs, docs).collect()}
    assert [found[k].lang_pred for k in (60, 61, 62, 67)] == ["und"] * 4 and found[63].lang_pred == "xx"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_small_languages_keep_their_trees(spark, monkeypatch):
    """Invented languages: one with many long texts, and one with two short ones."""
    monkeypatch.setattr(language_id, "MAX_SEQUENCES", 300)
    rng = random.Random(2)
    large = [(k, "".join(rng.choice("abcdefgh ") for _ in range(3000)), "large") for k in range(40)]
    labelled = spark.createDataFrame([*large, (50, "xyzzy zyx", "small"), (51, "yzx xyz", "small")], "doc_id long, text string, lang string")
    texts = spark.createDataFrame([(1, "zyx xyzzy"), (2, "abc hgf dea")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(texts, labelled).collect()} == {1: "small", 2: "large"}


def test_unknown_contexts_fall_back_to_their_longest_known_end():
    sequence = lambda text: np.array([int.from_bytes(text.encode(), "big")])
    tree = language_id.ContextTree(np.concatenate([sequence(t) for t in ("abcd", "xbce", "yycd", "zzzq")]), np.array([5.0, 1, 2, 9]))
    assert tree.chances(sequence("?bcd")) == tree.chances(sequence("!bcd")) > tree.chances(sequence("??cd")) > tree.chances(sequence("???d"))


def test_leaks_are_found_copied_and_reworded(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    own = next(r for r in items.orderBy("item_id").collect() if len(words_of(r.text)) > 35)
    copied = words_of(own.text)
    reworded = " ".join(w for k, w in enumerate(copied) if k % 5 or k > len(copied) - 8)
    extra = spark.createDataFrame([(-1, f"Intro. {own.text} End."), (-2, reworded), (-3, None), (-4, ""), (-5, "the of and")], "doc_id long, text string")
    every = docs.select("doc_id", "text").union(extra)
    found = {(r.doc_id, r.item_id) for r in find_benchmark_leaks(every, items).collect()}
    expected = {(d.doc_id, i.item_id) for d in every.collect() for i in items.collect() if i.text in (d.text or "")}
    assert found - expected == {(-2, own.item_id)} and expected <= found and (-1, own.item_id) in found


def test_items_with_half_of_their_words_are_found(spark, data_root):
    """Made-up leaks: each item with half of its words replaced, then its last five words, inside a document."""
    docs = [r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect()]
    items = spark.read.parquet(f"{data_root}/sf0.1/benchmark.parquet")
    rng, leaks = random.Random(1), []
    for k, item in enumerate(items.orderBy("item_id").collect()):
        own, around = words_of(item.text), words_of(docs[k % len(docs)])
        kept = set(rng.sample(range(len(own)), -(-len(own) // 2)))
        other = words_of(docs[-k % len(docs)]) or ["x"]
        text = [w if i in kept else rng.choice(other) for i, w in enumerate(own)] + own[-5:]
        leaks.append((item.item_id, " ".join([*around[:100], *text, *around[100:]])))
    found = find_benchmark_leaks(spark.createDataFrame(leaks, "doc_id long, text string").repartition(3), items)
    assert found.where("doc_id = item_id").count() >= 0.99 * len(leaks) > 100


def test_only_texts_that_share_enough_words_are_compared_in_order(monkeypatch):
    words = lambda text: find_words(*text_buffers(pa.array([text])), fold_case=True).hash
    space, rarity = np.ones((benchmark_leaks.FEATURES, benchmark_leaks.RANK), np.float32), np.ones(benchmark_leaks.FEATURES)
    items = benchmark_leaks.Items([1], ["a b c d e f g h a b"], None, space, rarity)
    assert items.judge(0, words("x a b c d e f g h a b x")) == (1.0, True, True)
    assert items.judge(0, words("a b c x f g h a b x")) == (0.8, True, True)
    monkeypatch.setattr(benchmark_leaks, "common_subsequence", None)
    assert items.judge(0, words("c d e f x y z c d e f")) == (0.0, False, False)


def test_domain_scores_prefer_the_target(docs, spark):
    target = docs.where("doc_id % 12 = 1").select("doc_id")
    found = {r.doc_id: r for r in score_by_domain(docs, target).collect()}
    like, other = ([found[k].score for k in range(60) if (k % 12 == 1) == own] for own in (True, False))
    assert max(like) < np.mean(other)
    assert found[60].score is None and found[61].n_words == 0


@pytest.mark.parametrize("bits", [8, 1 << 26])
def test_target_documents_are_told_apart(spark, monkeypatch, bits):
    """Null and repeated ids, and a bitmap so small that other ids fall on the target's bits."""
    monkeypatch.setattr(domain_scores, "FILTER_BITS", bits)
    ids = [None, *range(300), 7, 8]
    docs = spark.createDataFrame([(k, f"text {k}") for k in ids], "doc_id long, text string")
    target = spark.createDataFrame([(k,) for k in [None, 3, 7, 7, 150, 999]], "doc_id int")
    found = [tuple(r) for r in domain_scores._marked(docs, target).collect()]
    assert sorted(found, key=repr) == sorted(((k, f"text {k}", k in (3, 7, 150)) for k in ids), key=repr)


def test_domain_losses_match_counts_of_all_pairs(spark, rows, docs):
    """More distinct words than any fixed vocabulary of a few thousand, and each of them counts."""
    more = [(1000 + k, " ".join(f"w{k * 20 + i}" for i in range(30)), None, None, 1) for k in range(200)]
    every, target = [*rows, *more], {k for k, *_ in more[::2]}
    table = docs.union(spark.createDataFrame(more, DOCS))
    texts = {k: [None, *words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t, *_ in every}
    texts = {k: w for k, w in texts.items() if len(w) > 2}
    counts = []
    for own in (target, set(texts)):
        pairs, words = Counter(), Counter()
        for k in own & set(texts):
            pairs.update(zip(texts[k], texts[k][1:]))
            words.update(texts[k][1:])
        counts.append((pairs, words))
    size, total = (sum(words.values()) for _, words in counts)
    loss = lambda k, pairs, words, scale: np.mean([
        np.log2(words[b] * scale + 20) - np.log2(pairs[a, b] * scale + 20 * (words[b] * scale + 1) / (size + len(counts[1][1])))
        for a, b in zip(texts[k], texts[k][1:])
    ])
    found = {r.doc_id: r for r in score_by_domain(table, spark.createDataFrame([(k,) for k in target], "doc_id long")).collect()}
    assert set(found) == {k for k, *_ in every}
    for k in texts:
        expected = [loss(k, *counts[0], 1.0), loss(k, *counts[1], size / total)]
        assert [found[k].target_loss, found[k].background_loss] == pytest.approx(expected, rel=1e-4)


def test_pages_are_laid_out(spark):
    html = "<title>no</title><p>A &amp; B<p>two<br>lines<ul><li>x<li>y<ol><li>z</ol></ul><div hidden>no</div><table><tr><th>Name<td>1<tr><td>n<td>22</table><script>'</p>'</script>end"
    text = "A & B\n\ntwo\nlines\n\n- x\n- y\n  1. z\n\nName  1\nn     22\n\nend"
    assert visible_text(html) == text
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<td>a</table></p><b" + "<div>" * 3000 + "deep")], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_page_text(pages).collect()}
    assert found[2] == found[3] == "" and found[4].endswith("deep")


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div style="overflow:hidden">a</div>', "a"),
        ('<div class="overflow-hidden">a</div>', "a"),
        ('<div aria-hidden="false" title="display:none">a</div>', "a"),
        ('<a href="/hidden-gems">a</a>', "a"),
        ("<p>a</p><div HIDDEN=''>no</div><div class=x hidden>no</div>", "a"),
        ('<p>a</p><div style="color:red; Display : none !important; display:block">no</div>', "a"),
        ('<div style="visibility:hidden">no<p style="visibility:visible">a</p>no</div>', "a"),
        ('<ol data-start="7"><li>a</ol>', "1. a"),
        ("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> be</p>", "Let x=2 be"),
        ("<p>a<svg><title/><path d='M0'/><desc>no</desc><text>b</text><text>c</text></svg></p>", "a\nb\nc"),
        ("<select><option>a<option selected>b</select>", "a\nb"),
    ],
)
def test_only_hidden_elements_are_left_out(html, text):
    assert visible_text(html) == text


def test_audit_finds_exactly_the_damage(spark):
    """Against a plain join of both tables: records altered to the same, a shorter or a longer length, lost and added."""
    schema = "page_id long, url string, html string"
    pages = [(k, f"u{k}" if k % 7 else None, f"<p>{k}" * (k % 40)) for k in range(2500)]
    damage = {0: None, 5: "damaged", 999: "", 1000: "x" * 5000, 1700: "damaged", 1701: "damaged", 2499: None}
    bad = [(k, u, damage.get(k, h)) for k, u, h in pages if k not in damage or damage[k] is not None]
    bad += [(7000, "added", "x"), (2500, "added", "x"), (-3, "added", "x")]
    sound, worn = ({k: (u, h) for k, u, h in rows} for rows in (pages, bad))
    want = {
        (k, "missing" if k not in worn else "extra" if k not in sound else "altered")
        for k in sound.keys() | worn.keys()
        if sound.get(k) != worn.get(k)
    }
    pages, bad = (warc_records(spark.createDataFrame(rows, schema)) for rows in (pages, bad))
    assert audit_replicas(pages, pages).count() == 0
    found = [(r.record_id, r.fault) for r in audit_replicas(pages, bad).collect()]
    assert sorted(found) == sorted(want)


def test_audit_of_records_that_share_or_lack_an_id(spark):
    schema = "page_id long, url string, html string"
    rows = [(None, "u", f"{k}") for k in range(300)] + [(4, "u", f"{k % 3}") for k in range(9)] + [(5, "u", None)]
    bad = [(None, "u", "changed"), *rows[1:], (4, "u", "0")]
    pages, worn = (warc_records(spark.createDataFrame(r, schema)) for r in (rows, bad))
    assert audit_replicas(pages, warc_records(spark.createDataFrame(rows[::-1], schema))).count() == 0
    found = [(r.record_id, r.fault) for r in audit_replicas(pages, worn).collect()]
    assert sorted(found, key=str) == [(4, "altered"), (None, "extra"), (None, "missing")]


def test_empty_tables(spark, docs):
    none, path = docs.limit(0), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_duplicates(none),
        remove_repeated_passages(none),
        identify_languages(none, none),
        find_benchmark_leaks(none, items),
        find_benchmark_leaks(docs, items.limit(0)),
        score_by_domain(none, none),
        pack_sequences(none, path),
        similar_vectors(vectors),
        extract_page_text(pages),
        audit_replicas(warc_records(pages), warc_records(pages)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
