"""Fill-in-middle texts, ranked search and the word-pair model against plain Python, on small made-up rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ballotmap.llm import byte_tokens, fill_middle, impact_search, kneser_ney

DOCS = "doc_id long, text string, n_lines string, output int, rank string, score string, _key int, slot int"
ODD = [
    "", "\n", "\n\n\n", "no line end", "é🙂\nÀ Z\n\nx", "has <S> inside\nb", "a b c\nd e f\ng\n" * 40, "a b c\nd e f\ng\n" * 40,
    "x" * 30000, "The the THE ÀÉ àé 0x1F", "one\x0btwo\x0cthree four\x00", "\r\n \t", "y z\n" * 9000,
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices("ba ke Li mo nu-ra se, ti".split(), k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(n, t, "x", 1, "y", "z", 2, 3) for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None,) * 8], DOCS).repartition(5)


def test_skip_list_places_every_rank():
    rng = random.Random(1)
    for size in [0, 1, 7, 8, 9, 64, 65, 700]:
        widths = [rng.randint(1, 9) for _ in range(size)]
        units = fill_middle.SkipList(widths)
        assert [units.place(rank) for rank in range(size + 1)] == [sum(widths[:rank]) for rank in range(size + 1)]


def test_rearranged_texts_and_their_restoration(docs):
    changed = fill_middle.fill_in_middle(docs.withColumn("more", docs.doc_id), rate=80)
    rows = changed.withColumn("again", fill_middle.restored(changed.output, changed.form)).collect()
    assert len(rows) == docs.count() and "more" in changed.columns
    forms = collections.Counter()
    for r in rows:
        text = r.text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[n : n + 8], 16) for n in (0, 8, 16, 24)]
        start, end = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = "".join(lines[:start]), "".join(lines[start:end]), "".join(lines[end:])
        form = "plain" if not text or "<S>" in text or h[2] % 100 >= 80 else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (r.n_lines, r.form, r.output, r.again) == (len(lines), form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(p), len(m)))
        forms[form] += 1
    assert min(forms.values()) > 20


@pytest.mark.parametrize("pattern, kind", [
    (r"[^\x20\x09-\x0D]+", byte_tokens.WORD_BYTES), (r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", byte_tokens.TERM_BYTES),
])
def test_hashed_tokens_equal_a_regular_expressions(pattern, kind):
    texts = pa.array(["cut off", *ODD, None, "tail", "cut off"])[1:-1]
    hashes, counts = byte_tokens.hashed_tokens(texts, kind)
    tokens = [re.findall(pattern, lower(t)) for t in texts.to_pylist()]
    assert counts.tolist() == list(map(len, tokens))
    flat = [t for text in tokens for t in text]
    assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist())))


def ranked(docs, items, kept):
    """Every document scored for every item, straight from the formula."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(doc_id, collections.Counter(term.findall(lower(text)))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = collections.Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
    out = []
    for item_id, terms in items.items():
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * n_docs // total
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:kept], 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_DOCS", 40)
    monkeypatch.setattr(impact_search, "STEP", 4)
    rows = [(1, "ba ba KE zzz"), (2, "li the d"), (3, None), (4, "absent"), (1, "mo"), (None, "ti àé ÀÉ"), (5, "x" * 30000 + " ra")]
    terms = {1: {"ba", "ke", "zzz", "mo"}, 2: {"li", "the", "d"}, None: {"ti", "àé", "ÀÉ"}, 5: {"x" * 30000, "ra"}}
    items = spark.createDataFrame(rows, "item_id int, text string")
    known = [(r.doc_id, r.text) for r in docs.collect()]
    for size in (8_000_000, 9000):
        monkeypatch.setattr(impact_search, "PASS_BYTES", size)
        assert sorted(map(tuple, impact_search.search(docs, items, 7).collect()), key=str) == ranked(known, terms, 7)
    assert impact_search.search(docs.limit(0), items).count() == impact_search.search(docs, items.limit(0)).count() == 0


def test_search_tree_keeps_ties_and_skips_rows_it_lacks():
    rng = np.random.default_rng(0)
    grid = np.where(rng.random((30, 90)) < 0.3, rng.integers(1, 4, (30, 90)), 0)
    tree = impact_search.K2Treap(*np.nonzero(grid), grid[np.nonzero(grid)])
    for _ in range(40):
        rows, weights = rng.choice(200, 12, replace=False), rng.integers(0, 3, 12)
        scores = sum(grid[r] * w for r, w in zip(rows, weights) if r < 30) + np.zeros(90, "i8")
        columns, found = tree.best(rows, weights, 5, 1)
        least = max(np.sort(scores)[-5], 1)
        assert sorted(zip(columns.tolist(), found.tolist())) == [(c, s) for c, s in enumerate(scores.tolist()) if s >= least]


def test_pair_model_equals_its_definition(docs, monkeypatch):
    monkeypatch.setattr(kneser_ney, "COUNTED_TOKENS", 500)
    monkeypatch.setattr(kneser_ney, "FILE_TEXT_BYTES", 2000)
    train, texts = docs.filter("doc_id % 3 > 0 or doc_id is null"), [(r.doc_id, r.text) for r in docs.collect()]
    cut = lambda text: re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [" "]
    pairs, counts = collections.Counter(), collections.Counter()
    for _, tokens in ((d, cut(t)) for d, t in texts if d is None or d % 3):
        pairs.update(zip(["", *tokens], tokens))
        counts.update(tokens)
    before = collections.Counter(w for _, w in pairs)
    following, by_count = collections.Counter(), collections.defaultdict(collections.Counter)
    for (v, _), n in pairs.items():
        following[v] += n
        by_count[v][min(n, 3)] += 1
    discounts = lambda table: (0.0, *kneser_ney.discounts(*(sum(n == k for n in table.values()) for k in (1, 2, 3, 4))))
    of_pairs, of_words = discounts(pairs), discounts(before)
    spare = sum(of_words[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(v, w):
        alone = (before[w] - of_words[min(before[w], 3)]) / len(pairs) + spare / (len(counts) + 1)
        if not following[v]:
            return alone
        left = sum(of_pairs[k] * n for k, n in by_count[v].items()) / following[v]
        return (pairs[v, w] - of_pairs[min(pairs[v, w], 3)]) / following[v] + left * alone

    for v in ("ba", "", "never seen"):
        assert sum(chance(v, w) for w in counts) + chance(v, "also unseen") == pytest.approx(1)
    model = kneser_ney.fit(train)
    assert (model.tokens, model.words, model.pairs) == (counts.total(), len(counts), len(pairs))
    got = collections.Counter()
    for r in kneser_ney.score(docs, model, ["doc_id", "text"]).collect():
        tokens = cut(r.text)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert r.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(["", *tokens], tokens)))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for t in tokens))
        got[r.doc_id] += 1
    assert got == collections.Counter(d for d, _ in texts)


def test_an_empty_corpus_gives_every_text_the_same_chance(docs):
    model = kneser_ney.fit(docs.limit(0))
    assert {(r.n_known, r.score, r.base_score) for r in kneser_ney.score(docs, model, ["doc_id"]).collect()} == {(0, 0.0, 0.0)}
