"""Classifiers and document filters on small rows made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from learnmart.llm.contamination import contaminated
from learnmart.llm.language import LanguageModel, identify_language
from learnmart.llm.lines import _buckets, _outline, _possible, _similar, _units, duplicate_lines, remove_duplicate_lines
from learnmart.llm.quality import QualityModel, score_quality
from learnmart.llm.toxicity import ToxicityModel, score_toxicity

DOCS = "doc_id bigint, text string, score string"


def prose(seed: int, words: int = 60, syllables: str = "ka lo mi ren tu sa vo del pi nor") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables.split(), k=r.randint(1, 4))) for _ in range(words))


def test_language_model_reads_whole_texts(spark):
    kinds = {"aa": "ka lo mi ren tu", "bb": "üx çe ßo qy wj"}
    texts = [(lang, prose(k, 80, s)) for k in range(60) for lang, s in kinds.items()]
    model = LanguageModel.fit([t for _, t in texts[:80]], [lang for lang, _ in texts[:80]])
    shares = model.probabilities(pa.array([t.encode() for _, t in texts[80:]]))
    assert [model.languages[k] for k in shares.argmax(axis=1)] == [lang for lang, _ in texts[80:]]
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 34 !", "x"), (4, prose(99, 3000, kinds["bb"]), "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in identify_language(docs, model).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("bb", True)}
    assert {r.lang_pred for r in identify_language(docs, LanguageModel.fit([], [])).collect()} == {"und"}


def test_toxicity_model_on_held_out_texts(spark):
    texts = [prose(k) + (" grobnik" if k % 3 == 0 else "") for k in range(300)]
    labels = [int(k % 3 == 0) for k in range(300)]
    model = ToxicityModel.fit(texts[:200], labels[:200])
    assert ((model.score(texts[200:]) >= 0.5) == np.array(labels[200:])).mean() > 0.95
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, texts[0], "x"), (3, texts[0], "x")], DOCS)
    scores = [r.score for r in score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] < 0.5 < scores[2] == scores[3]
    assert ToxicityModel.fit([], []).score(["a"])[0] < 0.5


def test_quality_model_sees_junk_anywhere(spark):
    texts = [prose(k, 300) + (" zap$$$" * 150 if k % 3 == 0 else "") + prose(k + 1000, 100) for k in range(240)]
    labels = [int(k % 3 != 0) for k in range(240)]
    model = QualityModel.fit(texts[:160], labels[:160])
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts[160:])] + [(-1, None, None)], DOCS)
    got = score_quality(docs, model, score="good").orderBy("doc_id").collect()
    assert [r.good >= 0.3 for r in got[1:]] == [y == 1 for y in labels[160:]]
    assert got[0].text is None and got[1].score == "kept"
    assert score_quality(docs.limit(0), model).count() == 0


def test_repeated_lines(spark):
    a, b = prose(1, 60), prose(2, 60)
    near = a.rsplit(" ", 1)[0]
    rows = [(1, f"{a}\n{b}", "x"), (2, f"{a.upper()}!\nown line", "x"), (3, near, "x"), (4, None, "x"), (5, "---\n---", "x"),
            (6, "", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.line, r.first_key, r.first_line) for r in duplicate_lines(docs).collect()}
    assert got == {(2, 0, 1, 0), (3, 0, 1, 0)}
    left = {r.doc_id: r.text for r in remove_duplicate_lines(docs).collect()}
    assert left[1] == rows[0][1] and left[2] == "own line" and left[4] is None and left[5] == "---\n---"
    assert duplicate_lines(docs.limit(0)).count() == 0


def test_lines_with_changed_words_or_letters(spark):
    rows = []
    for k in range(200):
        words = prose(k + 100, (4, 12, 20, 60)[k % 4]).split()
        copy = [*words]
        for at in range(1, len(words), 12):
            copy[at] = copy[at][:-1] + "x" if len(words) == 4 else "zzzz"
        rows += [(k, " ".join(words)), (k + 1000, " ".join(copy))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = spark.createDataFrame([(a[0], a[1], b[1]) for a, b in zip(rows[::2], rows[1::2], strict=True)], "k long, x string, y string")
    alike = {r.k for r in pairs.filter(_similar(0.8)).collect()}
    got = {r.first_key for r in duplicate_lines(docs).collect() if r.doc_id == r.first_key + 1000}
    assert len(alike) > 150 and got <= alike and len(got) >= 0.97 * len(alike)


def test_lines_that_only_end_alike_share_no_bucket(spark):
    rows = [(k, f"{' '.join(f'own{k}x{n}' for n in range(20))} that") for k in range(100)]
    assert _buckets(spark.createDataFrame(rows, "k long, t string")).count() == 0


def test_outlines_never_rule_out_similar_lines(spark):
    rows = []
    for k in range(300):
        words = prose(k, (6, 15, 60)[k % 3]).split()
        rows.append((" ".join(words), " ".join("zzzz" if n % (4 + k % 7) == 0 else w for n, w in enumerate(words))))
    pairs = spark.createDataFrame(rows, "x string, y string").select(_units("x").alias("x"), _units("y").alias("y"))
    got = {tuple(r) for r in pairs.select(_similar(0.8, F.col("x"), F.col("y")), _possible(0.8, _outline("x"), _outline("y"))).collect()}
    assert (True, True) in got and (False, False) in got and (True, False) not in got


def lines_that_share_a_passage(spark):
    """Lines 0 to 299, different enough to stay, and a near copy of each, numbered from 1000."""
    shared, rows = prose(500, 20), []
    for k in range(300):
        words = [*shared.split(), *(f"own{k}x{n}" for n in range(10))]
        rows += [(k, " ".join(words)), (k + 1000, " ".join([*words[:-1], "zzzz"]))]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_near_copies_among_many_lines_that_share_a_passage(spark):
    got = {(r.first_key, r.doc_id) for r in duplicate_lines(lines_that_share_a_passage(spark)).collect()}
    assert got == {(k, k + 1000) for k in range(300)}


@pytest.mark.parametrize("changed, caught", [(0, True), (1, True), (12, False)])
def test_benchmark_passages(spark, changed, caught):
    item = prose(5, 60).split()
    copy = item[:len(item) - changed] + [f"new{k}" for k in range(changed)]
    rows = [(1, f"{prose(6)} {' '.join(copy).upper()}, {prose(7)}", "x"), (2, prose(8), "x"), (3, None, "x"), (4, "", "x")]
    bench = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "")], "item_id bigint, text string")
    got = [(r.doc_id, r.item_id, r.start, r.words) for r in contaminated(spark.createDataFrame(rows, DOCS), bench).collect()]
    assert got == ([(1, 9, 60, 60)] if caught else [])


def test_long_lines_that_nearly_repeat(spark):
    words = [f"word{k}" for k in range(2000)]
    near, far = [*words[:1990], *("new",) * 10], words[::-1]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate((words, near, far))], "doc_id long, text string")
    assert [(r.doc_id, r.first_key) for r in duplicate_lines(docs).collect()] == [(1, 0)]


@pytest.mark.parametrize("every, alike", [(12, True), (3, False)])
def test_edit_similarity_of_long_lines(spark, every, alike):
    words = prose(11, 1500).split()
    changed = ["zzzzzz" if k % every == 0 else w for k, w in enumerate(words)]
    pair = spark.createDataFrame([(" ".join(words), " ".join(changed))], "x string, y string")
    assert pair.select(_similar(0.8)).first()[0] is alike
