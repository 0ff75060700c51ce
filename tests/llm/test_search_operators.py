"""Contamination, spelling variants and whitening against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from zoneflow.llm import contamination, spelling, whitening
from zoneflow.llm.tables import WorkFolder

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def work(spark):
    return WorkFolder(spark, "search_tests")


def hits(text: str | None, items: list[tuple[int | None, str | None]], length: int) -> tuple[int, set[int], set[str]]:
    """Number of words, places of words in windows, and the items these are from, one comparison after another."""
    words, places, found = WORD.findall((text or "").translate(LOWER)), set(), set()
    for item, own in items:
        own = WORD.findall((own or "").translate(LOWER))
        size = min(length, len(own))
        windows = [own[i : i + size] for i in range(len(own) - size + 1)] if size else []
        for i in range(len(words)):
            if any(words[i : i + size] == w for w in windows):
                places |= set(range(i, i + size))
                found.add("" if item is None else str(item))
    return len(words), places, found


@pytest.fixture(scope="module")
def invented():
    """Made-up texts of few words, so that passages recur; items overlap, repeat, and may be short, blank or null."""
    pick = random.Random(3)
    text = lambda n: pick.choice([" ", "-", "\n"]).join(pick.choice(["Ab", "b7", "é", "ÉA", "c"]) for _ in range(n))
    items = [*enumerate([text(9) for _ in range(6)]), (6, "zz"), (7, ""), (8, None), (None, text(5)), (9, "?!"), (1, text(6))]
    texts = [text(pick.randrange(60)) for _ in range(60)] + [None, "", ".", "ZZ", "x " * 50_000 + "zz", items[0][1], items[0][1]]
    texts.append(f"{items[1][1].upper()} zz, {items[2][1]}")
    return texts, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_contamination_equals_comparing_every_window(spark, work, invented, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    texts, items = invented
    docs = spark.createDataFrame([(i, t, i, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words long, items string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in contamination.benchmark_matches(docs.repartition(3), tests, work, 5).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        count, places, found = hits(text, items, 5)
        covered = [place for p in rows[i].passages for place in range(p["start"], p["start"] + p["words"])]
        assert (rows[i].n_words, covered, rows[i]["items"]) == (count, sorted(places), sorted(found))
    clean = contamination.drop_contaminated(docs, tests, work, 5)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, t in enumerate(texts) if not hits(t, items, 5)[1]]


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    """All words get one hash, as if every pair collided."""
    real = contamination.word_hashes
    monkeypatch.setattr(contamination, "word_hashes", lambda texts: (np.zeros_like(real(texts)[0]), real(texts)[1]))
    found = contamination.ItemWindows([("a", "one two three")], 3).search(contamination.pa.array(["one two four", "x one two three"]))
    assert found[1] == [[], [(1, 3)]]


def test_contamination_of_empty_tables(spark, work):
    none, some = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a b")]))
    assert contamination.benchmark_matches(none, some, work).count() == 0
    assert [tuple(r) for r in contamination.benchmark_matches(some, none, work).collect()] == [(1, 2, [], [])]
    assert contamination.drop_contaminated(some, none, work).count() == 1


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_comparing_every_pair(spark, work):
    pick = random.Random(8)
    counts = Counter()
    for base in ["".join(pick.choices("abcdé", k=pick.randint(6, 8))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "z" * 5000]:
        counts[base] += pick.choice([700, 130, 25])
        for often in (130, 25, 24, 5, 4):
            place, kind = pick.randrange(len(base)), pick.randrange(3)
            base = base[:place] + pick.choice("abcdéß")[: kind > 0] + base[place + (kind < 2) :]
            counts[base] += often
    words = [w for w, n in counts.items() for _ in range(n)] + [None, "", "short"] * 9
    frame = spark.createDataFrame([(w, 1, "clash") for w in words], "word string, n int, root string")
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    close = {w: [] for w in kept}
    for a, b in combinations(kept, 2):
        if near(a, b):
            close[a].append(b)
            close[b].append(a)
    form = {}
    for w in kept:
        best = min(close[w], key=lambda x: (-kept[x], x), default=None)
        form[w] = best if best and kept[best] >= 5 * kept[w] else None
    rows = spelling.spelling_variants(frame, work).collect()
    assert len(rows) == len(kept) and sum(r.form is not None for r in rows) > 50
    for r in rows:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (kept[r.word], len(close[r.word]), form[r.word], kept.get(form[r.word]), root)
    assert any(form[form[w]] for w in kept if form[w])
    assert spelling.spelling_variants(frame.limit(0), work).count() == 0


def test_signatures_are_not_broadcast(spark, work, capsys):
    """A small table of words has many times as many signatures."""
    words = work.keep(spark.createDataFrame([("letter", 9), ("letters", 5)], "word string, n long"))
    pairs = spelling.near_words(words)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r.word for r in pairs.collect()) == ["letter", "letters"]


def test_document_words(spark):
    docs = spark.createDataFrame([(1, "Été ABCdef-abcdef7abcde ×÷"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.document_words(docs).collect()] == ["Été", "abcdef", "abcdef", "abcde", "×÷"]
    assert [r.word for r in spelling.document_words(docs, 6).collect()] == ["abcdef", "abcdef"]


def test_leading_eigenvectors_equal_a_full_decomposition():
    pick = np.random.default_rng(1)
    spread = pick.standard_normal((300, 20)) * np.linspace(0.1, 9, 20)
    for matrix in (spread.T @ spread, np.diag([4.0, 4, 2, 0]), np.ones((5, 5)), np.zeros((3, 3)), np.diag([1, 1 - 1e-9, 0.5])):
        values, vectors = whitening.leading_eigenvectors(matrix, 16)
        full = np.linalg.eigvalsh(matrix)[::-1]
        assert len(values) == min(16, (full > 1e-9 * max(full.max(), 1e-9)).sum())
        assert np.allclose(values, full[: len(values)], rtol=1e-12) and np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11 * max(full.max(), 1))
        for shift in (0.3, 1.5, 3.0):
            assert whitening.eigenvalues_above(matrix, shift) == (full > shift).sum()


def test_whitening(spark, work):
    pick = np.random.default_rng(2)
    vectors = (pick.integers(-50, 50, (200, 6)) * [1, 2, 3, 4, 5, 0] + 1_000_000).tolist()
    rows = [*enumerate(vectors), (200, vectors[0]), (201, None), (202, [1, 2, None, 4, 5, 6]), (203, [1]), (204, [])]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, vector array<long>, component string")
    found = whitening.whitened(frame.repartition(4), work).toPandas().sort_values(["vec_id", "component"])
    distinct = np.unique(np.array(vectors), axis=0)
    n, centred = len(distinct), distinct - distinct.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert set(found["n"]) == {n} and set(found["component"]) == set(range(1, 6)) and found["vec_id"].nunique() == 201
    assert found["identity_error"].max() < 1e-9
    own = found["whitened"].to_numpy().reshape(201, 5)
    expected = ((np.array([*vectors, vectors[0]]) - distinct.mean(0)) @ axes[:, :0:-1]) / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(own), np.abs(expected), atol=1e-8)
    assert np.allclose(found["explained"][:5], values[:0:-1] / values.sum())
    sums = [sum(int(x[i]) for x in distinct) for i in range(6)]
    exact = [sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in vectors]
    assert [int(x) for x in found["deviation"][::5]] == [*exact, exact[0]]


def test_whitening_without_any_spread(spark, work):
    for rows in ([], [(1, None)], [(1, [])], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, vector array<long>"), work).count() == 0


def test_fixed_point(spark):
    frame = spark.createDataFrame([([0.5, -0.3, None, float("nan"), float("inf"), 1e30],), (None,)], "v array<float>")
    assert [r[0] for r in frame.select(whitening.fixed_point("v", 10)).collect()] == [[5, -4, None, None, None, None], None]
