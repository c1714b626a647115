"""SimHash groups, spelling variants and whitening against brute force, on texts and vectors made up for the tests."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wattgrid.llm import components, simhash_dedup, spelling, whitening


def _smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    written = []
    write = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df: written.append(1) or write(df))
    links = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(spark.createDataFrame([(5000, 4000), (4000, 4000)], "a long, b long"))
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    assert found == {**{i: 0 for i in range(1001)}, 4000: 4000, 5000: 4000}
    assert len(written) <= 2 + 2 * 15
    assert components.smallest_reachable(links.filter("a = b")).count() == 0


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _texts():
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "ONE", "Éa b", "x y z", "w " * 50]
    for _ in range(25):
        base = [f"w{rng.randrange(300)}" for _ in range(400)]
        for k in range(8):
            texts.append(" ".join(base))
            base[rng.randrange(400)] = "Changed"
    return texts


@pytest.mark.parametrize("subtree", [20_000, 8])
def test_simhash_groups_equal_brute_force(spark, subtree):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    codes = {i: _simhash(t) for i, t in enumerate(texts)}
    near = [(i, j) for i in codes for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    expected = _smallest_reachable(codes, near)
    assert len(set(expected.values())) < len(set(codes.values()))  # some groups hold different fingerprints
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.simhash_groups(docs, subtree=subtree).collect()}
    assert found == {i: (f"{codes[i]:016x}", expected[i]) for i in codes}


def test_simhash_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "c d e f"), (None, "a b"), (7, "a b")], "doc_id long, text string")
    rows = simhash_dedup.simhash_groups(docs).collect()
    assert len(rows) == 4
    assert {r.component_id for r in rows if r.doc_id is None} == {None}
    assert simhash_dedup.simhash_groups(docs.filter("false")).count() == 0
    long_text = "word another thing " * 60_000
    assert simhash_dedup.simhash(long_text) == _simhash(long_text)


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (20, 15), dtype=np.uint64)
    codes = np.unique(np.concatenate([base, (base[:, None] ^ flips).ravel(), np.arange(40, dtype=np.uint64)]))
    for limit in (0, 2, 3):
        i, j = simhash_dedup.trie_pairs(codes, codes, limit)
        near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= limit
        assert len(i) == near.sum() and set(zip(i.tolist(), j.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(8)
    letters = "abcdeé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))) for _ in range(60)]
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ababab", "bababa", "Ärgernis", "ärgernis"]
    for word in list(words):  # made-up misspellings
        at = rng.randrange(len(word))
        words += [word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]]
    texts = [" ".join(rng.choice(words[: rng.randrange(5, len(words))]) for _ in range(300)).replace("a", "A", 20) for _ in range(60)]
    texts += [None, "", "1-2", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 5 * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}
    found = spelling.group_variants(spelling.count_words(docs, 199)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(form.values())
    assert spelling.group_variants(spelling.count_words(docs.filter("false"))).count() == 0


def test_pivots_are_disjoint_and_cheapest():
    assert spelling.pivots([0, 1, 2], [5, 1, 9]) == [0, 2]
    assert spelling.pivots([0, 1, 4, 6], [5, 1, 2, 9]) == [1, 2]
    assert spelling.pivots([3, 4], [1, 1]) == []


def _check_components(matrix, many):
    values, vectors = whitening.leading_components(matrix, many)
    exact = np.linalg.eigvalsh(matrix)[::-1][:many]
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, exact, atol=1e-12 * scale * len(matrix), rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(many), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * scale * len(matrix)


def test_eigenvectors_of_plain_and_degenerate_matrices():
    rng = np.random.default_rng(2)
    for size in (1, 2, 3, 8, 64):
        x = rng.normal(size=(200, size)) * rng.uniform(0.1, 9, size)
        _check_components(np.cov(x.T, bias=True).reshape(size, size), min(4, size))
    _check_components(np.eye(6), 4)
    _check_components(np.diag([3.0, 3.0, 1.0, 1.0, 0.0]), 4)
    q, _ = np.linalg.qr(rng.normal(size=(20, 20)))
    _check_components((q * ([5.0] * 3 + [5 - 1e-9] + [1.0] * 16)) @ q.T, 4)


def test_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 8)) * np.arange(1, 9) / 4).astype(np.float32).tolist()
    odd = [None, [1.0] * 7 + [None], [math.nan] * 8, [math.inf] + [0.0] * 7]
    rows = list(enumerate(vectors + vectors[:90] + [vectors[0]] * 50 + odd))
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, n int, x int")
    found = whitening.whiten(table).orderBy("vec_id", "component").collect()
    x = np.floor(np.array([v for _, v in rows[: -len(odd)]]) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    values, basis = values[::-1][:4], basis[:, ::-1][:, :4]
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(len(x)) for c in (1, 2, 3, 4)]
    white = np.array([r.whitened for r in found]).reshape(-1, 4)
    exact = (x - fit.mean(axis=0)) @ basis / np.sqrt(values)
    assert np.allclose(white * np.sign(white[0]), exact * np.sign(exact[0]), atol=1e-9)
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in found[::4]] == deviation.tolist()
    assert np.allclose([r.explained for r in found[:4]], values / np.trace(covariance), rtol=1e-9)
    assert {r.n for r in found} == {len(fit)} and 0 <= found[0].identity_error < 1e-9
    for few in (table.filter("false"), table.filter("vec_id = 1"), table.filter(f"vec_id >= {len(x)}")):
        assert whitening.whiten(few).count() == 0
