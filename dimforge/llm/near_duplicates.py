"""Near-duplicate documents: a Jaccard join on word shingles with multi-match prefixes.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.75
or more. If shingles are sorted by any common order, two linked sets share a shingle in their
first ``n - ceil(0.75 n) + 1`` ones, and ``l`` shingles if both prefixes are ``l - 1`` longer.
The join uses this twice, and loses no link:

1. In the order of shingle hashes, to drop every document whose prefix shares too few
   shingles with any other. This takes a fraction of all shingles and no pairs.
2. Among the rest, from rare to frequent shingles. Each document chooses its ``l`` by the
   estimated cost of its candidates: a longer prefix is read in more posting lists, but lets
   fewer pairs through, since a pair must then share the smaller ``l`` of both. The places of
   shared shingles in both sets rule out most other pairs before any set is compared.

Groups of copies must not produce all their pairs. In each posting list, documents are first
compared with one leader only, and connected ones become a component. Only shingles that
still occur in several components go on, with another leader, as long as that halves the
pairs ahead. What then remains is compared in full, across components only; sketches of the sets
settle most of these comparisons inside the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.columns import set_aside
from dimforge.llm.texts import TextBlock, mix64, with_text_columns
from dimforge.operators.graph import connected_components
from dimforge.sources.tables import new_work_dir, write_and_reload

SHINGLE_WORDS = 5
PERCENT = 75
EXTRA = 0.1  # by how much of its set a document lengthens its prefix in the first step
LONGEST = 16  # largest number of shared shingles that the second step asks for
PAIRS_PER_ENTRY = 4  # posting lists that make no more pairs than this are compared in full at once
CHANCE = 0.1  # by how much chance may outweigh the shared part of a set when a further leader is drawn
SKETCH_WORDS = 16  # 64-bit words of a set's sketch
BROADCAST_ROWS = 200_000  # rows of one or two integers that are sent to every executor


def shingle_sets(block: TextBlock) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as lower case.

    A text of fewer than five words has its whole sequence as one shingle, one without words none.
    """
    block = block.lowered()
    starts, ends, offsets = block.words()
    words = block.hashes(starts, ends)
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    windows = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        windows = mix64(windows + words[i: i + n] + np.uint64(1))
    found = []
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            found.append(np.unique(windows[a: b - SHINGLE_WORDS + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for word in words[a:b]:
                whole = mix64(whole + word)
            found.append(whole)
    return found


def least_overlap(n: int) -> int:
    """Shingles that a set of ``n`` shares at least with any set it links to."""
    return -(-PERCENT * n // 100)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its counted rows allow it; otherwise joins shuffle it."""
    return F.broadcast(df) if df.count() <= rows else df


def document_sets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``set_id`` (equal for equal sets, null without words) of each text."""

    def prepare():
        def measure(block: TextBlock) -> list:
            found = shingle_sets(block)
            return [list(map(len, found)), [set_id(x) if len(x) else None for x in found]]

        return measure

    return with_text_columns(docs, "n_shingles long, set_id long", prepare, text_col, keep)


def set_id(shingles: np.ndarray) -> int:
    key = mix64(np.array([shingles.sum() + np.uint64(len(shingles))])) ^ np.bitwise_xor.reduce(shingles)
    return int(key.view(np.int64)[0])


def hash_prefixes(docs: DataFrame) -> DataFrame:
    """One row per ``shingle`` of each text's prefix in hash order, with the ``set_key`` of its set.

    Both are shortened to make the shuffle smaller. Should different ones meet, a document may
    seem to have more in common with others than it has, never less.

    The prefix is longer than the shortest one by a share of the set, so that linked sets have
    several shingles in common there: that share of what the smaller one must overlap.
    """

    def prepare():
        def measure(block: TextBlock) -> list:
            found = shingle_sets(block)
            ids = [set_id(x) if len(x) else None for x in found]
            found = [x[: len(x) - least_overlap(len(x)) + max(1, int(EXTRA * len(x)))] for x in found]
            return [ids, list_column(found)]

        return measure

    prefixes = with_text_columns(docs, "set_id long, prefix array<long>", prepare, keep=[])
    return prefixes.select(short(F.col("set_id"), 40).alias("set_key"), F.explode("prefix").alias("shingle")).withColumn(
        "shingle", short(F.col("shingle"), 48))


def short(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def list_column(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(parts).view(np.int64))


def full_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and all ``shingles`` of each text."""

    def prepare():
        def measure(block: TextBlock) -> list:
            return [list_column(shingle_sets(block))]

        return measure

    return with_text_columns(docs, "shingles array<long>", prepare, keep=["set_id"])


def with_prefix_length(postings: DataFrame) -> DataFrame:
    """Choose each set's prefix; returns ``set_id``, ``need``, ``n``, ``s``, ``sketch`` and the prefix as ``shingles``.

    ``s`` counts the shingles of the set that other sets have too; it overlaps with none by more.
    ``sketch`` has a bit for each of them, which several may share.

    ``postings`` has one row per set: its size ``n`` and ``shared``, the shingles that other sets
    have too, as (df, shingle) from rare to frequent. Shingles of no other set come before them
    in the prefix. The cost of asking for ``l`` shared shingles is the length of all posting lists
    of the prefix, plus a comparison for every ``l`` of their entries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, shared = batch.columns
            df, shingles = (shared.values.field(i).to_numpy() for i in (0, 1))
            at = shared.offsets.to_numpy()
            rows, parts, sketches = [], [], []
            for i, (key, n) in enumerate(zip(ids.to_pylist(), sizes.to_pylist())):
                a, b = at[i], at[i + 1]
                must = least_overlap(n)
                first = b - a - must + 1  # shared shingles in the shortest prefix
                if first < 1:
                    continue
                reads = np.cumsum(df[a:b])
                asked = np.arange(1, min(LONGEST, must) + 1)
                entries = reads[np.minimum(first + asked - 2, b - a - 1)]
                best = int(np.argmin(entries + entries / asked * np.sqrt(n)))
                parts.append(shingles[a: a + first + best])
                rows.append((key, best + 1, n, b - a))
                bits = np.zeros(64 * SKETCH_WORDS, np.uint8)
                bits[mix64(shingles[a:b].view(np.uint64)) % np.uint64(len(bits))] = 1
                sketches.append(np.packbits(bits).view(np.uint64))
            if parts:
                yield pa.RecordBatch.from_arrays([
                    *(pa.array(column, t) for column, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int32()))),
                    list_column(sketches), list_column(parts),
                ], names=["set_id", "need", "n", "s", "sketch", "shingles"])

    return postings.select("set_id", "n", "shared").mapInArrow(
        run, "set_id long, need int, n int, s int, sketch array<long>, shingles array<long>")


def early_match(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Whether a shingle that two sets share can be one of the first that a link needs.

    ``a`` and ``b`` hold each set's size ``n``, the ``need`` of its prefix, and the place ``at`` of
    the shingle in the set, from rare to frequent. Linked sets share ``k`` shingles or more, which
    their sizes give. After the first ``l`` of these, ``k - l`` must still follow in both sets.
    """
    k = F.ceil(PERCENT * (a["n"] + b["n"]) / (100 + PERCENT))
    return F.greatest(a["at"] - a["n"], b["at"] - b["n"]) < F.least(a["need"], b["need"]) - k


def flat_sketch(sets: DataFrame) -> DataFrame:
    """``set_id`` and its sketch as one column a word, with the number of its bits."""
    words = [F.col("sketch")[i].alias(f"w{i}") for i in range(SKETCH_WORDS)]
    return sets.select("set_id", F.aggregate("sketch", F.lit(0), lambda n, w: n + F.bit_count(w)).alias("bits"), *words)


def sketches_allow(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Whether two sets may overlap enough for a link, by their sketches.

    Each bit that only one of them has stands for a shingle or more that the other lacks."""
    k = F.ceil(PERCENT * (a["n"] + b["n"]) / (100 + PERCENT))
    apart = reduce(add, [F.bit_count(a[f"w{i}"].bitwiseXOR(b[f"w{i}"])) for i in range(SKETCH_WORDS)])
    more = a["bits"] - b["bits"]
    return F.least(2 * a["s"] - apart - more, 2 * b["s"] - apart + more) >= 2 * k


def linked(spark: SparkSession, pairs: DataFrame, sets: DataFrame, base: str) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. Only sets of some pair are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            x, y = (c.values.to_numpy().view(np.uint64) for c in (left, right))
            p, q = left.offsets.to_pylist(), right.offsets.to_pylist()
            keep = []
            for i in range(len(batch)):
                u, v = x[p[i]: p[i + 1]], y[q[i]: q[i + 1]]
                both = len(np.intersect1d(u, v, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(u) + len(v) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = write_and_reload(spark, pairs, f"{base}-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = sets.join(small(met), "set_id", "left_semi")
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")
    return write_and_reload(spark, compared, base)


def pairs_across(lists: DataFrame) -> int:
    """How many entries of the posting lists meet an entry of another component."""
    sizes = lists.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    lists = sizes.groupBy("shingle").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("within"))
    return lists.agg(F.coalesce(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2), F.lit(0))).first()[0]


def similar_sets(spark: SparkSession, postings: DataFrame, sets: DataFrame, base: str) -> DataFrame | None:
    """Components (node, component) of the sets that link; None if no two do."""
    links, components, turn, before = None, None, 0, math.inf
    places = ("n", "need", "at")
    entries = postings.agg(F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()[0]
    while True:
        turn += 1
        if components is None:
            placed = postings.withColumn("component", F.col("set_id"))
        else:
            placed = postings.join(small(components), F.col("set_id") == F.col("node"), "left").drop("node")
            placed = placed.withColumn("component", F.coalesce("component", "set_id"))
        placed = placed.select("set_id", "need", "n", "s", "component", F.posexplode("shingles").alias("at", "shingle"))
        placed = placed.withColumn("at", F.col("at") + F.col("n") - F.col("s"))
        # Edited copies of one text are closer to it than to each other. It shares most of its
        # shingles, so the first leader of a list is the set with the largest shared part. Chance
        # counts more each time, to try others. Lists within one component are done with.
        chance = F.pmod(F.xxhash64("set_id", F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        draw = F.lit(CHANCE * (turn - 1)) * chance - F.col("s") / F.col("n")
        drawn = F.struct(draw.alias("draw"), "set_id", "need", "n", "at", "component")
        lists = placed.groupBy("shingle").agg(
            F.min(drawn).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"),
        ).where("low < high")
        open_lists = placed.join(small(lists.select("shingle", "leader")), "shingle")
        open_lists = write_and_reload(spark, open_lists, f"{base}/open-{turn}")
        ahead = pairs_across(open_lists)
        if ahead <= PAIRS_PER_ENTRY * entries or 2 * ahead > before:
            break
        before = ahead
        pairs = (
            open_lists.where(F.col("component") != F.col("leader.component"))
            .where(early_match({c: F.col(c) for c in places}, {c: F.col(f"leader.{c}") for c in places}))
            .groupBy(F.least("set_id", "leader.set_id").alias("a"), F.greatest("set_id", "leader.set_id").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("need", "leader.need")).alias("least"))
            .where("shared >= least")
        )
        found = linked(spark, pairs.select("a", "b"), sets, f"{base}/leaders-{turn}")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        components = connected_components(spark, links)
    rest = open_lists.select("shingle", "set_id", *places, "component", "s")
    rest = rest.join(flat_sketch(postings), "set_id")
    measures = (*places, "s", "bits", *[f"w{i}" for i in range(SKETCH_WORDS)])
    mine, theirs = {c: F.col(c) for c in measures}, {c: F.col(f"{c}_b") for c in measures}
    other = rest.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "component", *measures)])
    pairs = (
        rest.join(other, "shingle")
        .where((F.col("set_id") < F.col("set_id_b")) & (F.col("component") != F.col("component_b")))
        .where(early_match(mine, theirs) & sketches_allow(mine, theirs))
        .groupBy(F.col("set_id").alias("a"), F.col("set_id_b").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("need", "need_b")).alias("least"))
        .where("shared >= least")
    )
    found = linked(spark, pairs.select("a", "b"), sets, f"{base}/rest")
    if found.isEmpty():
        return components
    return connected_components(spark, found if links is None else links.unionByName(found))


def components_of_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``n_shingles`` and ``component`` of each document.

    ``component`` is equal for documents that links connect, and null for one without words.
    """
    base = new_work_dir(spark, "near-duplicates")
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    measured = write_and_reload(spark, document_sets(keyed, keep=["doc_id", "text_key"]), f"{base}/sets")

    # Documents that share enough of their prefix with any others. Copies count as others here.
    prefixes = hash_prefixes(docs)
    common = prefixes.groupBy("shingle").count().where("count > 1").select("shingle")
    common = write_and_reload(spark, common, f"{base}/common")
    hits = prefixes.join(small(common), "shingle", "left_semi").groupBy("set_key").agg(F.count("*").alias("hits"))
    classes = measured.where("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.min(F.struct("text_key", "doc_id")).alias("one"))
    need = F.greatest(F.lit(1), F.floor(EXTRA * F.ceil(F.col("n") * PERCENT / 100)))
    chosen = classes.withColumn("set_key", short(F.col("set_id"), 40)).join(hits, "set_key").where(F.col("hits") >= need * F.col("copies"))
    chosen = write_and_reload(
        spark, chosen.select("set_id", "one.text_key", F.col("one.doc_id").alias("_id")), f"{base}/chosen"
    )
    picked = keyed.join(small(chosen), "text_key").where(F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = write_and_reload(spark, full_sets(picked), f"{base}/full")

    entries = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")).withColumn(
        "shingle", short(F.col("shingle"), 48))
    frequency = entries.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    frequency = write_and_reload(spark, frequency, f"{base}/frequency")
    # A row that repeats id and text is here twice, hence the set.
    shared = entries.join(small(frequency), "shingle").groupBy("set_id").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_set(F.struct("df", "shingle"))).alias("shared")
    )
    postings = write_and_reload(spark, with_prefix_length(shared), f"{base}/postings")
    components = similar_sets(spark, postings, sets, base)

    narrow = measured.select("doc_id", "text_key", "n_shingles", "set_id")
    if components is None:
        placed = narrow.withColumn("component", F.col("set_id"))
    else:
        placed = narrow.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    return write_and_reload(spark, placed.drop("set_id"), f"{base}/placed")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` that the document reaches over links, itself
    included. A null or empty text has no shingles and links with nothing. Rows that repeat a
    ``doc_id`` are kept; a null ``doc_id`` is never the smallest unless all are null.
    """
    placed = components_of_texts(spark, docs)
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("_least"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("_least")).alias("component_id"),
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``.

    Documents without words stay. Of rows that repeat both id and text, one stays.
    """
    docs, back = set_aside(docs, ["doc_id", "text"])
    placed = components_of_texts(spark, docs).where("component is not null")
    rows = placed.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("n"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = rows.groupBy("component").agg(F.min(order).alias("first"))
    marked = rows.join(first, "component").withColumn("_stays", order == F.col("first")).where("n > 1 or not _stays")
    marked = write_and_reload(
        spark, marked.select("text_key", F.col("doc_id").alias("_id"), "_stays"), new_work_dir(spark, "repeated")
    ).withColumnRenamed("text_key", "_text")
    match = (F.xxhash64("text") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    found = docs.join(small(marked), match, "left")
    once = found.where("_stays").dropDuplicates(["_text", "_id"])
    return back(found.where("_stays is null").unionByName(once))
