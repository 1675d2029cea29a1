"""Removes near-duplicate lines across a corpus.

Each distinct line is normalised and sketched by MinHash: each of eight orders of
the line's shingles keeps the first one. Lines that agree in two orders share a
bucket, and edit similarity decides. Each is compared with the bucket's first line
and with its neighbours, which links most groups; after that, with all lines of the
bucket that are not yet in its group. Of each connected group of lines one
occurrence stays. Everything is DataFrame work.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.llm.bits import normalised
from learnmart.llm.components import connected_components, keep
from learnmart.llm.joins import join_back

ORDERS = 8
SHORT, LONG = 80, 100  # characters; lines between them are sketched by words and by letters
WORDS = 3  # in a shingle of words; shingles of letters have 4, 7 or 10
NEIGHBOURS = 3  # buckets of up to four lines are compared in full at once, larger ones in a second step


def _lines(rows: DataFrame) -> DataFrame:
    """``(k, line, raw, seal)`` of every line with a letter or digit in the texts ``t``; ``seal`` names its text.

    An outer explode, because Spark adds a filter on the size of the array to
    an inner one and would compute the array a second time for it.
    """
    return (rows.select("k", F.posexplode_outer(F.split("t", "\n")).alias("line", "raw"))
            .filter(F.col("raw").rlike(r"[\p{L}\p{N}]")).withColumn("seal", F.xxhash64("raw")))


def _by_words(text: str) -> Column:
    """Whether a normalised text is long enough, and parted by enough spaces, to be compared word by word."""
    return (F.length(text) >= SHORT) & (F.length(text) <= F.size(F.split(text, " ")) * 20)


def _letter_per_word(text: str) -> Column:
    """The text with each word as one of some 49,000 characters, so that an edit distance counts words."""
    codes = F.transform(F.split(text, " "), lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xC000)) + F.lit(0x1000)))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _units(text: str) -> Column:
    """What two lines are compared by: ``code`` counts words, ``plain`` characters where a partner may be short."""
    return F.struct(F.when(~_by_words(text) | (F.length(text) <= LONG), F.col(text)).alias("plain"),
                    F.when(_by_words(text), _letter_per_word(text)).alias("code"))


def _similar(least: float, x: Column | None = None, y: Column | None = None) -> Column:
    """Whether the edit similarity of two lines is ``least`` or more, given their ``_units`` or as texts ``x`` and ``y``.

    Two lines with words enough are compared by words, all others by
    characters. Only the band of the edit table that the allowed distance can
    reach is computed.
    """
    def alike(x: Column, y: Column) -> Column:
        longer, shorter = F.greatest(F.length(x), F.length(y)), F.least(F.length(x), F.length(y))
        allowed = F.floor((1 - least) * longer + 1e-9).cast("int")
        return (longer - shorter <= allowed) & (F.call_function("levenshtein", x, y, allowed) >= 0)  # -1 beyond it

    x, y = _units("x") if x is None else x, _units("y") if y is None else y
    return F.when(x["code"].isNotNull() & y["code"].isNotNull(), alike(x["code"], y["code"])).otherwise(
        F.coalesce(alike(x["plain"], y["plain"]), F.lit(False)))


def _compared(rows: DataFrame, seals: DataFrame, small: int) -> DataFrame:
    """``(seal, units)`` of the lines in ``seals``, the only ones that are read again."""
    asked = keep(seals.distinct())
    if asked.count() <= small:
        asked = F.broadcast(asked)
    return keep(_lines(rows).join(asked, "seal").groupBy("seal").agg(F.first("raw").alias("raw")).select(
        "seal", normalised("raw").alias("plain")).select("seal", _units("plain").alias("units")))


def _outline(units: str) -> Column:
    """The lengths of a line's units, and a bit for each of its words; different words may share one."""
    code = F.col(units)["code"]
    bits = F.aggregate(F.split(code, ""), F.lit(0).cast("bigint"), lambda all_bits, c: all_bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(c) % 64)))
    return F.struct(F.length(code).alias("words"), F.length(F.col(units)["plain"]).alias("letters"), bits.alias("bits"))


def _possible(least: float, x: Column, y: Column) -> Column:
    """Whether two lines with these outlines can be similar; never false for lines that are.

    A changed word adds at most one word and takes away at most one, so it moves two bits at most.
    """
    def allowed(unit: str) -> Column:
        return F.floor((1 - least) * F.greatest(x[unit], y[unit]) + 1e-9)

    return F.when(x["words"].isNotNull() & y["words"].isNotNull(), (F.abs(x["words"] - y["words"]) <= allowed("words")) & (
        F.bit_count(x["bits"].bitwiseXOR(y["bits"])) <= 2 * allowed("words"))).otherwise(
        F.coalesce(F.abs(x["letters"] - y["letters"]) <= allowed("letters"), F.lit(False)))


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of line seals whose texts are similar."""
    return (pairs.join(texts.select(F.col("seal").alias("a"), F.col("units").alias("x")), "a")
            .join(texts.select(F.col("seal").alias("b"), F.col("units").alias("y")), "b")
            .filter(_similar(similarity, F.col("x"), F.col("y"))).select("a", "b"))


def _sketches(rows: DataFrame) -> DataFrame:
    """``(seal, width, m0..m7)`` of every distinct line: the first shingle in each order.

    Copies of a line give the same minima, so they merge before the shuffle and
    no text crosses it.

    Three words in a row tell long lines apart, without words of up to three letters,
    which would make all prose of a language alike. Short lines and scripts without
    spaces use letters, the more of them the longer the line, because most lines of a
    language share some short run of letters. Lines near a limit have both sketches, so
    that similar lines on either side of it still meet.
    """
    lines = (_lines(rows).select("seal", normalised("raw").alias("plain"))
             .select("seal", "plain", F.length("plain").alias("size"), F.split("plain", " ").alias("words")))
    size, dense = F.col("size"), F.col("size") > F.size("words") * 16
    letters = F.split("plain", "")
    units = lines.select("seal", F.explode_outer(F.array(
        F.when((size >= SHORT) & (size <= F.size("words") * 20),
               F.struct(F.lit(WORDS).alias("width"), F.filter("words", lambda w: F.length(w) > 3).alias("units"))),
        *(F.when(fits, F.struct(F.lit(width).alias("width"), letters.alias("units"))) for width, fits in (
            (4, (size <= 32) | dense), (7, size.between(25, 50)), (10, size.between(40, LONG)))))).alias("of")
    ).filter("of is not null").select("seal", "of.width", "of.units")
    after = lambda n: F.get("units", F.col("at") + n)
    shingles = (units.select("seal", "width", "units", F.posexplode_outer("units").alias("at", "unit"))
                .filter("at is null or at = 0 or at + width <= size(units)")
                .select("seal", "width", F.when(F.col("width") == WORDS, F.xxhash64("unit", after(1), after(2)))
                        .otherwise(F.xxhash64(F.slice("units", F.coalesce("at", F.lit(0)) + 1, F.col("width")))).alias("h")))
    # The shingle nearest to a fixed number comes first in that number's order.
    marks = random.Random(2024)
    return shingles.groupBy("seal", "width").agg(*(
        F.min(F.col("h").bitwiseXOR(F.lit(marks.getrandbits(64) - (1 << 63)))).alias(f"m{n}") for n in range(ORDERS)))


def _buckets(rows: DataFrame) -> DataFrame:
    """``(key, seal)``: lines that agree in two orders share a key.

    Most lines share no shingle with another. They leave before orders are
    paired, so the pairs are few.
    """
    single = _sketches(rows).select("seal", F.explode(F.array(*(
        F.xxhash64("width", F.lit(n), f"m{n}") for n in range(ORDERS)))).alias("key"))
    shared = single.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("n > 1")
    keys = shared.groupBy("seal").agg(F.sort_array(F.collect_set("key")).alias("keys"))
    return keys.select("seal", "keys", F.posexplode("keys").alias("at", "one")).select(
        "seal", "one", F.explode(F.slice("keys", F.col("at") + 2, F.size("keys"))).alias("other")).select(
        F.xxhash64("one", "other").alias("key"), "seal")


def _further_pairs(crowd: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of lines that share a bucket of ``crowd`` but no group yet, and may be similar.

    In each bucket all lines meet those outside its largest group, so a large
    group of near copies is not compared with itself.
    """
    lines = texts.select("seal", _outline("units").alias("outline")).join(groups.withColumnRenamed("node", "seal"), "seal", "left")
    placed = keep(crowd.join(lines, "seal").select("key", "seal", "outline", F.coalesce("component", "seal").alias("part")))
    mixed = (placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
             .agg(F.max(F.struct("n", "part"))["part"].alias("most"), F.count(F.lit(1)).alias("parts")).filter("parts > 1"))
    met = placed.join(mixed.select("key", "most"), "key")
    x, y = met.filter("part != most").alias("x"), met.alias("y")
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part"))
                  & ((F.col("y.part") == F.col("y.most")) | (F.col("x.seal") < F.col("y.seal")))
                  & _possible(similarity, F.col("x.outline"), F.col("y.outline"))).select(
        F.least("x.seal", "y.seal").alias("a"), F.greatest("x.seal", "y.seal").alias("b")).distinct()


def _repeats(docs: DataFrame, key: str, text: str, similarity: float, small: int) -> DataFrame:
    """``(k, line, seal, head)`` of every line that isn't the first of its group, ``head``."""
    rows = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("k"), F.col(text).alias("t"))
    # Each line first meets its bucket's first line and its neighbours there, so work follows the lines and not their pairs.
    bucket = Window.partitionBy("key").orderBy("seal")
    others = F.array(F.first("seal").over(bucket), *(F.lag("seal", n).over(bucket) for n in range(1, NEIGHBOURS + 1)))
    size = F.count(F.lit(1)).over(bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    met = keep(_buckets(rows).select("key", "seal", others.alias("others"), size.alias("n")).filter("n > 1"))
    texts = _compared(rows, met.select("seal"), small)
    pairs = met.select(F.explode("others").alias("a"), F.col("seal").alias("b")).filter("a < b").distinct()
    groups = connected_components(_confirmed(pairs, texts, similarity), "a", "b")
    further = _confirmed(_further_pairs(met.filter(F.col("n") > NEIGHBOURS + 1).select("key", "seal"), groups, texts, similarity), texts, similarity)
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(further)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "seal")
    placed = keep(_lines(rows).select("k", "line", "seal").join(groups, "seal", "left").select(
        "k", "line", "seal", F.coalesce("component", "seal").alias("part")))
    heads = keep(placed.groupBy("part").agg(F.min(F.struct("k", "line")).alias("head"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return join_back(placed, heads, "part", "n").filter((F.col("k") != F.col("head.k")) | (F.col("line") != F.col("head.line")))


def duplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = 0.8, small: int = 500_000) -> DataFrame:
    """``(key, line, first_key, first_line)`` of every line that repeats an earlier one.

    Lines count from 0. Lines are linked if they are equal, or if their sketches
    meet in a bucket and the edit similarity of their normalised texts is at
    least ``similarity``. The smallest (key, line) of a connected group is the
    first and stays. Lines without letters or digits, null and empty texts and
    null keys take no part. Rows that repeat a key count as one document.
    """
    return _repeats(docs, key, text, similarity, small).select(
        F.col("k").alias(key), "line", F.col("head.k").alias("first_key"), F.col("head.line").alias("first_line"))


def remove_duplicate_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = 0.8, small: int = 500_000) -> DataFrame:
    """``docs`` without the lines that :func:`duplicate_lines` finds.

    Documents that lose every line go; all others keep their columns. Texts
    without repeated lines, null ones included, come back as they are. Where
    different texts share a key, each loses only the lines that it repeats.
    """
    gone = _repeats(docs, key, text, similarity, small).groupBy("k").agg(F.collect_set(F.struct("line", "seal")).alias("gone"))
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    rest = F.filter(F.split(F.col("doc")[text], "\n"), lambda x, i: ~F.array_contains(
        "gone", F.struct(i.cast("int").alias("line"), F.xxhash64(x).alias("seal"))))
    joined = packed.join(gone, F.col("doc")[key] == F.col("k"), "left").withColumn(
        "rest", F.when(F.col("gone").isNotNull(), F.array_join(rest, "\n")))
    return joined.filter("rest is null or trim(rest) != ''").select(*(
        F.coalesce("rest", F.col("doc")[c]).alias(c) if c == text else F.col("doc")[c].alias(c)
        for c in docs.columns))
