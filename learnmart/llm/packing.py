"""Packs tokenised documents into training sequences by non-negative least squares.

Documents longer than a sequence fill whole sequences first; only the rest has
to be packed. The rests' lengths form a small histogram. Shallow combinations
of lengths that fill a sequence are enumerated, a non-negative least-squares
fit says how often to repeat each, the counts are rounded, and what is left is
packed greedily. All of this works on histogram counts; the documents
themselves are only numbered within their length class and never gathered.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnmart.llm.batches import flat, slices, utf8
from learnmart.llm.components import keep


class WordEncoder:
    """Token ids of texts, remembering those of frequent words.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words end to end. Arrow splits the texts and numbers their
    distinct words, so that Python looks up each word once per batch. Words met
    first, which are the frequent ones, stay known; the memory for them is
    bounded. New words of ASCII and Latin-1 letters are lower-cased and split
    here by the tokenizer's own pattern, which is much faster; all others go
    through the tokenizer whole.
    """

    NORMAL = ["NFC", "Replace", "Lowercase"]
    #: Characters whose normal form is plain lower case; the rest, and marks of special tokens, take the long way.
    OTHER = re.compile(r"[^\t-\r\x20-\x7e\xc0-\xd6\xd8-\xf6\xf8-\xff]|<\|")

    def __init__(self, definition: str, remember: int = 800_000):
        self.tokenizer, rules = Tokenizer.from_str(definition), json.loads(definition)
        self.remember = remember
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.pattern = None
        normal = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        if normal == self.NORMAL and [x["type"] for x in split] == ["Split", "ByteLevel"] and split[0]["invert"]:
            self.pattern = regex.compile(split[0]["pattern"]["Regex"] + r"|\0")
            letters = [chr(c) for c in range(0x21, 0x100) if not self.OTHER.match(chr(c))]
            self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 ``texts`` end to end, and where each text's ids start (one more at the end)."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string(), safe=False))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        known = self.words
        ids = [known.get(w) for w in distinct]
        new = [n for n, found in enumerate(ids) if found is None]
        for n, found in zip(new, self._ids([distinct[n].decode("utf-8", "replace") for n in new]), strict=True):
            ids[n] = found
            if len(known) < self.remember:
                known[distinct[n]] = found
        data, at = flat(pa.array(ids, pa.large_binary()).take(coded.indices))
        return data.view("<u4"), at[words.offsets.to_numpy() - words.offsets[0].as_py()] // 4

    def _ids(self, words: list[str]) -> list[bytes]:
        other = self.OTHER.search
        long_way = [n for n, w in enumerate(words) if not self.pattern or other(w)]
        skip, found, parts, ids = set(long_way), [b""] * len(words), self.parts, []
        # A NUL, which no plain word holds, marks the end of each.
        plain = [n for n in range(len(words)) if n not in skip]
        ends = iter(plain)
        for part in self.pattern.findall(" \0 ".join([*(words[n] for n in plain), ""]).lower()) if plain else []:
            if part == "\0":
                found[next(ends)] = b"".join(ids)
                ids = []
                continue
            known = parts.get(part)
            if known is None:
                tokens = self.tokenizer.model.tokenize(part.translate(self.letters))
                known = np.array([t.id for t in tokens], "<u4").tobytes()
                if len(parts) < self.remember // 2:
                    parts[part] = known
            ids.append(known)
        whole = self.tokenizer.encode_batch_fast([words[n] for n in long_way], add_special_tokens=False)
        for n, e in zip(long_way, whole, strict=True):
            found[n] = np.array(e.ids, "<u4").tobytes()
        return found


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(definition)


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, key: str, text: str, end_id: int,
                     capacity: int) -> DataFrame:
    """``(key, start, length, ids_crc32, doc_tokens, unit, at, room)``: whole sequences of each document, then its rest.

    A unit is what gets a place of its own, and takes ``room`` tokens there.
    Rests under a 32nd of a sequence share units of an eighth: they are laid end
    to end there, from ``at`` on, and cut where a unit is full.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[key].dataType.simpleString()
    shared, short = capacity // 8, capacity // 32
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "unit", "at", "room"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        encoder, units = _encoder(definition.value), count()
        common, filled = 0, shared  # the shared unit that is open, and its tokens so far
        for batch in slices(batches, "t", 8 << 20):
            out: list[tuple] = []
            ids, ends = encoder.encode(batch.column("t"))
            for row in range(batch.num_rows):
                found, start = np.append(ids[ends[row]:ends[row + 1]], np.uint32(end_id)).astype("<u4"), 0
                while start < len(found):
                    if len(found) - start < short:
                        if filled == shared:
                            common, filled = next(units), 0
                        piece, place = found[start:start + shared - filled], (common, filled, shared)
                        filled += len(piece)
                    else:
                        piece = found[start:start + capacity]
                        place = next(units), 0, len(piece)
                    out.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(found), *place))
                    start += len(piece)
            rows, *rest = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("k").take(pa.array(rows)), *(pa.array(c, pa.int64()) for c in rest)], ["k", *numbers])

    return docs.select(F.col(key).alias("k"), utf8(text).alias("t")).mapInArrow(
        run, f"k {kind}, " + ", ".join(f"{n} bigint" for n in numbers))


def nnls(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a x - b|`` (active sets after Lawson and Hanson)."""
    n = a.shape[1]
    x, active = np.zeros(n), np.zeros(n, bool)
    slack = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(rounds):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if not n or gain.max() <= slack:
            break
        active[gain.argmax()] = True
        while True:
            z = np.zeros(n)
            z[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (z[active] > 0).all():
                x = z
                break
            falling = active & (z <= 0)
            step = np.min(x[falling] / np.maximum(x[falling] - z[falling], 1e-300))
            x = x + step * (z - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_sequences(counts: np.ndarray, depth: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """``(classes, repeats)`` that together use up ``counts`` exactly.

    ``counts[c]`` pieces take ``c`` steps each, and a sequence holds ``len(counts) - 1``
    steps. Combinations of at most ``depth`` classes are fitted first; the
    residue is packed largest first, as many equal sequences at a time as the counts allow.
    """
    full, left, plan = len(counts) - 1, counts.astype(np.int64).copy(), []
    present = [int(c) for c in np.flatnonzero(left)]
    combos = {(full,)} if full in present else set()
    sums = {(c,): c for c in present}
    for _ in range(depth - 1):
        sums = {(*combo, c): total + c for combo, total in sums.items() for c in present
                if c <= combo[-1] and total + c <= full}
        combos |= {combo for combo, total in sums.items() if total == full}
    combos = sorted(combos)
    if combos:
        a = np.zeros((full + 1, len(combos)))
        for k, combo in enumerate(combos):
            np.add.at(a[:, k], list(combo), 1)
        weight = np.sqrt(np.arange(full + 1) / full)[:, None]  # long pieces are the hard ones to place
        for combo, times in sorted(zip(combos, nnls(a * weight, left * weight[:, 0]), strict=True), key=lambda p: -p[1]):
            need = np.bincount(combo, minlength=full + 1)
            repeats = int(min(round(times), (left[need > 0] // need[need > 0]).min()))
            if repeats > 0:
                plan.append((combo, repeats))
                left -= need * repeats
    while left.any():
        room, combo, spare = full, [], left.copy()
        while room and (fits := np.flatnonzero(spare[:room + 1])).size:
            c = int(fits[-1])
            n = int(min(room // c, spare[c]))
            combo += [c] * n
            spare[c] -= n
            room -= n * c
        need = np.bincount(combo, minlength=full + 1)
        repeats = int((left[need > 0] // need[need > 0]).min())
        plan.append((tuple(combo), repeats))
        left -= need * repeats
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
                   capacity: int = 4096, step: int = 32) -> DataFrame:
    """One row per piece: ``key, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``end_id`` follows each document's tokens; null and empty texts have only
    that. Rests are rounded up to ``step`` tokens to choose partners, which
    bounds the padding, and then laid end to end; the shortest are first joined
    into larger units, which have no padding. Repeated rows are packed as
    documents of their own. Other columns are not read.
    """
    spark, steps = docs.sparkSession, capacity // step
    pieces = keep(tokenised_pieces(docs, tokenizer_file, key, text, end_id, capacity).withColumn(
        "class", F.ceil(F.col("room") / step).cast("int")).withColumn("part", F.spark_partition_id()))
    first = F.count_if(F.col("at") == 0)  # every unit has one piece that begins it
    tally = pieces.groupBy("class", "part").agg(first.alias("n"))
    histogram = np.zeros(steps + 1, np.int64)
    for c, n in tally.groupBy("class").agg(F.sum("n")).collect():
        histogram[c] = n
    # Runs: pieces first..first+repeats-1 of a class go to one place each in consecutive sequences.
    runs, used, sequence = [], np.zeros(steps + 1, np.int64), 0
    for combo, repeats in plan_sequences(histogram):
        for place, c in enumerate(combo):
            runs.append((c, int(used[c]), int(used[c]) + repeats, sequence, place))
            used[c] += repeats
        sequence += repeats
    runs = spark.createDataFrame(runs, "class int, low bigint, high bigint, first bigint, place int")
    before = tally.withColumn("before", F.sum("n").over(
        Window.partitionBy("class").orderBy("part")) - F.col("n")).select("class", "part", "before")
    within = Window.partitionBy("class", "part").orderBy("unit", "at")
    numbered = pieces.withColumn("row", first.over(within) - 1).join(before, ["class", "part"]).withColumn(
        "n", F.col("row") + F.col("before"))
    placed = numbered.join(F.broadcast(runs), "class").filter("n >= low and n < high").withColumn(
        "sequence_id", F.col("first") + F.col("n") - F.col("low"))
    earlier = Window.partitionBy("sequence_id").orderBy("place", "at").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("k").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
