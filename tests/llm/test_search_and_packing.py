"""Searches, archives and packing against brute force and exact round trips, on made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from learnmart.llm.bits import WIDTH, simhash
from learnmart.llm.components import connected_components, shared_folder
from learnmart.llm.nearest import nearest_neighbours
from learnmart.llm.packing import pack_documents, plan_sequences
from learnmart.llm.repeats import chunk_ends, repeated_spans
from learnmart.llm.simhash import GrayIndex, fingerprint, near_fingerprints, simhash_groups
from learnmart.llm.warc import digest, read_archives, read_record, write_archives
from tests.llm.test_filters import DOCS, prose


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 201)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200}


def test_gray_index_equals_brute_force(spark):
    r = np.random.default_rng(1)
    base = r.integers(0, 1 << 63, 400, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base[:150] ^ (np.uint64(1) << r.integers(0, 64, 150, dtype=np.uint64))
                                               for _ in range(4))]))
    want = {(q, m) for q in range(len(prints)) for m in np.flatnonzero(np.bitwise_count(prints ^ prints[q]) <= 2)}
    assert {p for q, m in GrayIndex(prints, prints).search(prints, 2) for p in zip(q, m, strict=True)} == want
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "f bigint")
    near = connected_components(near_fingerprints(table, "f", 2, group_rows=100), "a", "b").collect()
    signed = prints.view(np.int64)
    whole = connected_components(spark.createDataFrame(
        [(int(signed[a]), int(signed[b])) for a, b in want if a < b], "a bigint, b bigint"), "a", "b").collect()
    assert {(x.node, x.component) for x in near} == {(x.node, x.component) for x in whole}


@pytest.mark.parametrize("n", [1, 2, 7, 100_000])
def test_fingerprint_bits_are_majorities(spark, n):
    features = spark.range(n).select(F.lit("x").alias("g"), F.xxhash64("id").alias("h"))
    h = features.toPandas()["h"].to_numpy()
    want = sum(1 << k for k in range(WIDTH) if 2 * int((h >> k & 1).sum()) > n)
    assert [r.bits for r in simhash(features, ["g"], "h").collect()] == [want]


def test_simhash_groups(spark):
    rows = [(5, "One two  three four", "x"), (3, "one TWO three\nfour", "x"), (9, None, "x"), (8, " \t", "x"), (7, "word", "x")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[5] == got[3] and got[3][1] == 3 and got[9] == got[8] == ("0" * 16, 8)
    assert got[7] == (f"{fingerprint(b'word'):016x}", 7)


def test_neighbours_reach_the_recall(spark):
    r = np.random.default_rng(2)
    x = np.concatenate([r.normal(0, 1, (1500, 16)), np.tile(r.normal(0, 1, 16), (500, 1))]).round(3)
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0, None] * 8)]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id bigint, embedding array<double>")
    rows = nearest_neighbours(table, lambda k: k % 20 == 0, k=10, block_rows=300).collect()
    found = {}
    for row in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert set(found) == set(range(0, 2000, 20)) and all(len(v) == 10 for v in found.values())
    hits = 0
    for q, got in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(len(x)), -scores.round(9)))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_every_query_gets_its_neighbours(spark):
    """Also where its nearest leaves are nearly empty, and among vectors of another length."""
    r = np.random.default_rng(4)
    far = [(k, (r.normal(0, 0.01, 4) + np.eye(4)[k % 4] * 9).tolist()) for k in range(4)]
    many = [(k, (r.normal(0, 0.01, 4) - 5).tolist()) for k in range(4, 400)]
    longer = [(1000 + k, r.normal(0, 1, 6).tolist()) for k in range(5)] + [(2000, [1.0])]
    table = spark.createDataFrame(far + many + longer, "vec_id bigint, embedding array<double>")
    found = {}
    for row in nearest_neighbours(table, lambda k: (k < 4) | (k >= 1000), recall=0.0).collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert {q: len(set(v)) for q, v in found.items()} == {**dict.fromkeys(range(4), 20), **dict.fromkeys(range(1000, 1005), 4)}


def test_archives_come_back(spark):
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c", "ünique"), (4, "http://d", None), (5, "http://e", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = write_archives(pages, f"{shared_folder(spark)}/archives")
    got = {r.key: r for r in read_archives(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}
    assert all((r.payload_bytes, r.payload_digest) == (len((rows[k - 1][2] or "").encode()), digest((rows[k - 1][2] or "").encode()))
               for k, r in got.items())
    one = index.filter("key = 3").first()
    assert read_record(one.bundle, one.frame, one.start)[1].endswith("ünique".encode())


def test_repeated_passage_is_found_after_an_insertion(spark):
    shared = prose(1, 120)
    rows = [(1, f"{prose(2)} {shared} {prose(3)}", "x"), (2, f"x{prose(4)} {shared} {prose(5)}", "x"), (3, prose(6, 200), "x"),
            (4, None, "x"), (5, "", "x")]
    got = repeated_spans(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.first_key) for r in got} == {(2, 1)}
    assert sum(r.length for r in got) > 0.8 * len(shared)


def test_chunks_do_not_depend_on_the_text_before():
    for k in range(50):
        text, ends = prose(k).encode(), []
        for before in (b"", prose(k + 100).encode()):
            data = np.frombuffer(before + text, np.uint8)
            found = chunk_ends(data, np.array([0, len(before), len(data)])) - len(before)
            ends.append(found[found > 0].tolist())
        assert ends[0] == ends[1]


def test_packing_is_an_exact_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(k, 5 + 37 * k) for k in range(40)] + [None, "", "ΑΣ é 中文 it's <|endoftext|>x \0 y",
        " a\t\nB\x0b\x1cc\u3000d\u0301 ", prose(77, 5000)]
    rows = pack_documents(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], DOCS), path).collect()
    tokenizer, sequences = Tokenizer.from_file(path), {}
    for k, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start):
            piece = np.array(ids[at:at + r.length], "<u4")
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(piece.tobytes()))
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for pieces in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 4096


def test_short_documents_fill_their_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "two words").alias("text"))
    rows = pack_documents(docs.coalesce(1), path).collect()
    tokens = sum(r.length for r in rows)
    assert tokens == 3000 + 6000 * 3 and len({r.sequence_id for r in rows}) == -(-tokens // 4096)
    assert {r.doc_id for r in rows} == set(range(9000))


@pytest.mark.parametrize("counts", [{}, {100: 7}, {90: 1000, 38: 990, 10: 55, 128: 3}])
def test_plans_use_every_piece(counts):
    histogram = np.zeros(129, np.int64)
    for c, n in counts.items():
        histogram[c] = n
    used = np.zeros(129, np.int64)
    for combo, repeats in plan_sequences(histogram):
        assert sum(combo) <= 128
        used += np.bincount(combo, minlength=129) * repeats
    assert (used == histogram).all()
