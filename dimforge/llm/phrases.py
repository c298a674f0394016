"""Collocations: phrases whose words occur together far more often than apart.

Only frequent phrases are candidates, so the first task is to find them without a counter for
every phrase of the corpus. Phrases are hashed, the hashes are dealt over partitions, and each
partition keeps a Misra-Gries summary: a bounded set of counters which, when it overflows, loses
the same amount from each of them. Summaries of blocks of text merge into one of their union.
With more counters than ``2 * occurrences / threshold``, no counter loses half the threshold, so
every frequent phrase keeps at least the other half. Phrases of one and two words come first;
longer ones are looked at only where all their pairs may be frequent.

What survives is a superset of the frequent phrases. A last pass over the texts counts it by the
words themselves, so results never depend on hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.texts import TextBlock, mix64, text_blocks
from dimforge.sources.tables import new_work_dir, write_and_reload

MAX_WORDS = 5
COUNTERS = 1 << 20  # most counters of one partition's summary
PENDING = 1 << 21  # counts that a task holds before it hands them on
FILTER_BITS = 1 << 28  # largest filter of surviving phrases (32 MB)

BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[list(b" \t")] = True


def codes(hashes: np.ndarray, parts: int) -> np.ndarray:
    """What a summary keeps of hashes: the partition and 32 further bits."""
    return (hashes >> np.uint64(32) << np.uint64(32)) + (hashes & np.uint64(2**32 - 1)) % np.uint64(parts)


@dataclass(frozen=True)
class HashFilter:
    """Which hashes may be in a set: one bit for each code modulo the size, so no member is missed."""

    bits: np.ndarray
    parts: int

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = mix64(codes(hashes, self.parts)) & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    @classmethod
    def of(cls, members: DataFrame, parts: int) -> HashFilter:
        """Filter of a column ``code`` of mixed codes. Its words are put together by Spark, so that the
        driver receives no more than the filter itself, however many members there are."""
        size = 1 << 16
        wanted = 64 * members.count()
        while size < min(wanted, FILTER_BITS):
            size *= 2
        place = F.col("code").bitwiseAND(F.lit(size - 1))
        words = members.groupBy(F.shiftright(place, 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
        found = words.toArrow()
        bits = np.zeros(size // 64, np.uint64)
        bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
        return cls(bits, parts)


class Words:
    """The words of a block of texts, in order, with the language of each."""

    def __init__(self, block: TextBlock, langs: np.ndarray):
        block = block.lowered()
        self.block = block
        self.starts, self.ends, firsts = block.words(SEPARATORS)
        self.text = np.repeat(np.arange(len(block)), np.diff(firsts))
        self.lang = langs[self.text]
        breaks = np.concatenate([[0], np.cumsum(BREAKS[block.data])])
        # linked[i]: word i + 1 follows word i within one piece of text
        self.linked = np.zeros(len(self.starts), bool)
        self.linked[:-1] = (self.text[1:] == self.text[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])

    def phrases(self, possible: HashFilter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: where phrases start, and their hashes.

        With ``possible``, only phrases whose words and pairs of words may all be members."""
        hashes = self.block.hashes(self.starts, self.ends)
        alone = mix64(hashes + mix64(self.lang))
        linked = self.linked
        at = np.arange(len(hashes))
        if possible is not None:
            pairs = np.flatnonzero(linked)
            linked = np.zeros_like(linked)
            linked[pairs] = possible.has(longer(alone[pairs], hashes[pairs + 1]))
            at = np.flatnonzero(possible.has(alone))
        found = alone[at]
        yield 1, at, found
        for n in range(2, MAX_WORDS + 1):
            goes_on = linked[at + n - 2]
            at = at[goes_on]
            found = longer(found[goes_on], hashes[at + n - 1])
            yield n, at, found

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal for equal words only, and the words by number."""
        inside = ~SEPARATORS[self.block.data]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        words = pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(self.block.data[inside]))
        coded = words.dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mix64(hashes * np.uint64(0x9E3779B97F4A7C15) + following)


def blocks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of batches of (lang, text), and the language of each text of their blocks."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names = langs.dictionary.cast(pa.large_string())
        flat = TextBlock(np.frombuffer(b"".join(n.encode() for n in names.to_pylist()), np.uint8),
                         np.concatenate([[0], np.cumsum(pc.binary_length(names).to_numpy())]).astype(np.int64))
        codes = flat.hashes(flat.offsets[:-1], flat.offsets[1:])
        numbers = langs.indices.to_numpy()
        start = 0
        for block in text_blocks(batch.column(1)):
            mine = slice(start, start + len(block))
            yield Words(block, codes[numbers[mine]]), batch.column(0)[mine]
            start += len(block)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One count for each key, by rising key."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def thinned(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A Misra-Gries summary of at most ``capacity`` counters.

    If there are more, all of them lose the greatest count that does not fit."""
    if len(keys) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return keys[counts > 0], counts[counts > 0]


def phrase_mass(texts: DataFrame, parts: int) -> DataFrame:
    """Occurrences by language (``lang``; single words) and by hash partition (``part``), for
    phrases of up to two words (``long`` false) and for longer ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part = np.zeros((2, parts), np.int64)
        by_lang: dict[str, int] = {}
        for words, langs in blocks_of_words(batches):
            sizes = np.bincount(words.text, minlength=len(langs))
            for lang, size in zip(langs.to_pylist(), sizes.tolist()):
                by_lang[lang] = by_lang.get(lang, 0) + size
            for n, _, hashes in words.phrases():
                by_part[int(n > 2)] += np.bincount((codes(hashes, parts) & np.uint64(2**32 - 1)).astype(np.int64), minlength=parts)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([*by_lang, *[None] * (2 * parts)], pa.string()),
            "long": pa.array([None] * len(by_lang) + [False] * parts + [True] * parts, pa.bool_()),
            "part": pa.array([None] * len(by_lang) + 2 * list(range(parts)), pa.int32()),
            "mass": pa.array([*by_lang.values(), *by_part[0].tolist(), *by_part[1].tolist()], pa.int64()),
        })

    return texts.mapInArrow(run, "lang string, long boolean, part int, mass long").groupBy("lang", "long", "part").agg(
        F.sum("mass").alias("mass"))


def surviving_codes(texts: DataFrame, mass: np.ndarray, threshold: int, possible: HashFilter | None) -> DataFrame:
    """Mixed codes of all phrases that may occur ``threshold`` times, and of few others.

    Without ``possible``: phrases of one and two words; with it: longer ones. ``mass`` holds the
    most occurrences that each hash partition can have. Tasks hand on the counts of one stretch of
    text and one partition as a single row: 32 bits a phrase, the repeated ones first with their
    counts."""
    parts = len(mass)
    shared = texts.sparkSession.sparkContext.broadcast((2 * mass // threshold + 1, possible))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = shared.value[1]
        held, size = [], 0

        def hand_on() -> pa.RecordBatch:
            keys, counts = summed(*map(np.concatenate, zip(*held)))
            part = (keys & np.uint64(2**32 - 1)).astype(np.int32)
            order = np.lexsort((-counts, part))
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            keys, counts = (keys[order] >> np.uint64(32)).astype(np.uint32), counts[order]
            spans = [(p, a, b, a + np.count_nonzero(counts[a:b] > 1)) for p, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, *_ in spans], pa.int32()),
                "keys": pa.array([keys[a:b].tobytes() for _, a, b, _ in spans], pa.binary()),
                "counts": pa.array([counts[a:c].tobytes() for _, a, _, c in spans], pa.binary())})

        for words, _ in blocks_of_words(batches):
            new = [codes(hashes, parts) for n, _, hashes in words.phrases(possible) if (n > 2) == (possible is not None)]
            held.append(np.unique(np.concatenate(new), return_counts=True))
            size += len(held[-1][0])
            if size > PENDING:
                yield hand_on()
                held, size = [], 0
        if held:
            yield hand_on()

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = key[0].as_py()
        capacity = int(shared.value[0][part])
        keys, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        held, size = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return thinned(*summed(*map(np.concatenate, zip((keys, counts), *held))), capacity)

        for batch in batches:
            for some, repeated in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                new, more = np.frombuffer(some, np.uint32), np.frombuffer(repeated, np.int64)
                held.append((new, np.concatenate([more, np.ones(len(new) - len(more), np.int64)])))
                size += len(new)
                if size > max(PENDING, len(keys)):
                    keys, counts = merged()
                    held, size = [], 0
        keys, counts = merged()
        left = (keys[2 * counts > threshold].astype(np.uint64) << np.uint64(32)) + np.uint64(part)
        yield pa.RecordBatch.from_arrays([pa.array(mix64(left).view(np.int64))], names=["code"])

    return texts.mapInArrow(count, "part int, keys binary, counts binary").groupBy("part").applyInArrow(merge, "code long")


def exact_counts(texts: DataFrame, possible: HashFilter, threshold: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of all phrases that occur ``threshold`` times."""
    shared = texts.sparkSession.sparkContext.broadcast(possible)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs in blocks_of_words(batches):
            number, names = words.numbered()
            lang = langs.dictionary_encode()
            # A phrase is told apart by the number of the phrase without its last word, and that word.
            before = lang.indices.to_numpy().astype(np.int64)[words.text]
            text, tongue = None, lang.dictionary
            for n, at, hashes in words.phrases(shared.value):
                fits = shared.value.has(hashes) & (before[at] >= 0)
                at = at[fits]
                last = number[at + n - 1]
                _, first, mine, count = np.unique(before[at] * len(names) + last, return_index=True,
                                                  return_inverse=True, return_counts=True)
                if not len(at):
                    break
                stem, end = pa.array(before[at][first]), names.take(pa.array(last[first]))
                text = end if text is None else pc.binary_join_element_wise(text.take(stem), end, pa.scalar(" ", pa.large_string()))
                tongue = tongue.take(stem)
                before = np.full(len(number), -1)
                before[at] = mine
                yield pa.RecordBatch.from_arrays(
                    [tongue.cast(pa.string()), text.cast(pa.string()), pa.array(np.full(len(first), n, np.int32)), pa.array(count)],
                    names=["lang", "phrase", "words", "f"])

    counted = texts.mapInArrow(run, "lang string, phrase string, words int, f long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= threshold)


def part_of(phrase: Column, first: Column, words: Column) -> Column:
    """``words`` words of a phrase from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def cohesion(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact also where products pass 64 bits."""
    a, n, left, right = (c.cast("decimal(19,0)") for c in (a, n, left, right))
    return F.call_function("div", (a * n).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"), left * right)


def collocations(spark: SparkSession, docs: DataFrame, threshold: int = 100, top: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by how much they hold together.

    ``docs`` holds ``text`` and ``lang`` (null: ``und``); other columns are ignored. A-Z become
    lower case. Texts fall into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at
    spaces and tabs; a phrase lies within a piece. Null and empty texts have no words. Repeated
    rows count each time.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), and for the cut of the phrase
    in two that holds together least ``l`` and ``r`` (occurrences of the parts) and ``score`` =
    floor(1000 * a * n / (l * r)), where ``n`` counts the words of the language. Ties go to the
    earlier cut; equal scores to the more frequent, then to the first phrase in byte order. A phrase
    inside a longer one with at least ``absorb_percent`` of its occurrences is left out.
    """
    base = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fewest = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(fewest, MAX_WORDS * size // (threshold * COUNTERS) + 1)
    mass = write_and_reload(spark, phrase_mass(texts, parts), f"{base}/mass")
    limits = np.zeros((2, parts), np.int64)
    dealt = mass.where("part is not null").select(F.col("long").cast("int"), "part", "mass").toArrow()
    limits[dealt.column(0).to_numpy(), dealt.column(1).to_numpy()] = dealt.column(2).to_numpy()

    short = write_and_reload(spark, surviving_codes(texts, limits[0], threshold, None), f"{base}/short")
    long = write_and_reload(spark, surviving_codes(texts, limits[1], threshold, HashFilter.of(short, parts)), f"{base}/long")
    frequent = exact_counts(texts, HashFilter.of(short.unionByName(long), parts), threshold)
    frequent = write_and_reload(spark, frequent, f"{base}/frequent")

    candidates = frequent.where("words > 1")
    cuts = candidates.select("lang", "phrase", "words", F.col("f").alias("a"),
                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", part_of(F.col("phrase"), F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("rest", part_of(F.col("phrase"), F.col("cut") + 1, F.col("words") - F.col("cut")))

    def count_of(part: str, name: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))

    words = mass.where("lang is not null").select("lang", F.col("mass").alias("n"))
    scored = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(words, "lang")
    least = scored.withColumn("score", cohesion(*map(F.col, "anlr"))).groupBy("lang", "phrase", "words", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    spans = candidates.where("words > 2").select("lang", "phrase", "words", "f", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    spans = spans.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = spans.groupBy("lang", part_of(F.col("phrase"), F.col("first"), F.col("size")).alias("phrase")).agg(F.max("f").alias("around"))
    absorbed = 100 * F.coalesce("around", F.lit(0)) >= absorb_percent * F.col("a")
    left = least.join(around, ["lang", "phrase"], "left").where(~absorbed)
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "least.l", "least.r", "n", "least.score")
