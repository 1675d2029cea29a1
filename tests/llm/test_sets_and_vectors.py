"""Set similarity, hard negatives and whitening against brute force."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from learnmart.llm.minhash import near_duplicates, overlaps
from learnmart.llm.negatives import hard_negatives
from learnmart.llm.whitening import whiten


def _shingles(text: str | None, words: int = 4) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))) if found else frozenset()


def _components(sets: dict, percent: int = 80) -> dict:
    name = {k: k for k in sets}
    def root(k):
        while name[k] != k:
            k = name[k]
        return k
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            name[high] = low
    return {k: root(k) for k in sets}


def test_similar_sets_equal_brute_force(spark):
    # Made-up texts: near copies at many distances, so that some differ from the centre but not from each other.
    random, texts = np.random.default_rng(4), {}
    for family in range(6):
        base = [f"w{family}x{k}" for k in range(60)]
        for copy in range(25):
            words = list(base)
            for at in random.choice(60, random.integers(0, 5), replace=False):
                words[at] = f"new{random.integers(6)}"
            texts[family * 100 + copy] = " ".join(words)
    texts |= {900: None, 901: "", 902: " \t\n", 903: "Two Words", 904: "two\twords ", 905: "two words more", 906: "É a b c d", 907: "é a b c d",
              908: "long " * 50_000, 909: "LONG " * 60_000}
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id bigint, text string, node string").repartition(5)
    sets = {k: _shingles(t) for k, t in texts.items()}
    want = _components(sets)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(rows).collect()}
    assert got == {k: (len(sets[k]), want[k], want[k] == k) for k in texts}
    assert len(set(want.values())) > 10


def test_similar_sets_of_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "a b c d e"), (5, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, None), (5, "other")]
    got = sorted((tuple(r) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(5, 2, 3, False)] * 2 + [(3, 2, 3, True), (None, 2, 3, False), (None, 0, None, False), (5, 1, 5, True)], key=str)


def test_overlaps_are_exact():
    random = np.random.default_rng(2)
    a, b = ([np.unique(random.integers(0, 300, 80)) for _ in range(n)] for n in (7, 9))
    assert (overlaps(a, b, width=16) == [[len(np.intersect1d(x, y)) for y in b] for x in a]).all()


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, x string")


def test_hard_negatives_equal_brute_force(spark):
    random = np.random.default_rng(6)
    x = random.normal(size=(600, 8)) * 0.2 + random.normal(size=(12, 8))[random.integers(0, 12, 600)] * 0.3
    x[50:80] = x[7]  # ties
    labels = random.integers(0, 4, 600)
    rows = [(k, v.tolist(), int(y), "") for k, (v, y) in enumerate(zip(x, labels, strict=True))]
    odd = [(1000, None, 1, ""), (1010, [0.1] * 7 + [None], 1, ""), (1020, [float("nan")] * 8, 1, ""), (1030, [0.5] * 8, None, ""), (None, [0.5] * 8, 1, "")]
    got = {tuple(r) for r in hard_negatives(_vectors(spark, rows + odd + rows[:20]), lambda key: key % 10 == 0).collect()}
    whole, want = np.floor(x * 256).astype(int), set()
    for a in range(0, 600, 10):
        score = whole @ whole[a]
        order = [k for k in np.lexsort((np.arange(600), -score)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fit = [k for k in order if labels[k] != labels[a] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]][:5]
            want |= {(a, p, n + 1, k, score[p], score[k]) for n, k in enumerate(fit)}
    assert got == want and len(want) > 500
    assert hard_negatives(_vectors(spark, odd), lambda key: key % 10 == 0).collect() == []


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_numpy(spark, count_copies):
    random = np.random.default_rng(8)
    x = np.floor(random.normal(size=(300, 5)) * [90, 50, 30, 10, 5]).astype(int) + 10 ** 6
    x[100:250] = x[0]  # half of all rows hold one vector
    rows = [(k, v) for k, v in enumerate(x.tolist())] + [(None, x[3].tolist()), (400, None), (401, [1, None, 3, 4, 5]), (402, [])]
    got = whiten(spark.createDataFrame(rows, "vec_id bigint, x array<bigint>"), components=4, count_copies=count_copies).toPandas()
    fit = np.vstack([x, x[3]]) if count_copies else np.unique(x, axis=0)
    centred, n = fit - fit.mean(axis=0), len(fit)
    e, axes = np.linalg.eigh(centred.T @ centred / n)
    e, axes = e[::-1], axes[:, ::-1]
    assert len(got) == 301 * 4 and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    for c in range(4):
        part = got[(got["component"] == c + 1) & got["vec_id"].notna()].sort_values("vec_id")
        want = (x - fit.mean(axis=0)) @ axes[:, c] / np.sqrt(e[c])
        assert min(abs(part["whitened"] - want).max(), abs(part["whitened"] + want).max()) < 1e-8
        assert np.allclose(part["explained"], e[c] / e.sum())
        assert [int(v) for v in part["deviation"]] == [int(v) for v in ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1)]


def test_whitening_without_variance(spark):
    schema = "vec_id bigint, x array<bigint>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], schema)).collect() == []
    flat = whiten(spark.createDataFrame([(1, [2, 3]), (2, [4, 3])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in flat) == [(1, 1, 1.0), (2, 1, 1.0)]
    with pytest.raises(ValueError, match="1 to 2"):
        whiten(spark.createDataFrame([(1, [2]), (2, [4, 3])], schema))
