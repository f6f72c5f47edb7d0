"""Phrases whose words occur together far more often than chance has it.

Texts are walks through a weighted de Bruijn graph. A node is a run of words,
and an edge joins two runs that overlap in all but their outer words. Only the
longest edges are counted: at every word one edge starts, of five words, or
fewer where its piece of text ends first. How often a shorter phrase occurs
follows from the flow through its node: the edges that begin with it, the
shortened ones at piece ends included.

A rare word pair ends a walk like a piece end does, since no frequent phrase
holds one. Rare pairs are known from a table of pair counts of fixed size, in
which pairs may share a place; sharing can only keep a pair that could go. The
fuller the table, the fewer edges it shortens, and the counts stay exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored

LONGEST = 5
LEAST = 100
TOP = 2000
UNKNOWN = "und"
# Places in the table of pair counts (a power of two), and blocks in which tasks hand it on.
PLACES, BLOCKS = 1 << 24, 1 << 12
# Bytes of text read together, and phrases that a task counts before it hands them on.
TOGETHER = 1 << 23
COUNTED = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = bytearray(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FOLD[9] = 32
for _end in b".,;:!?\n\x0b\x0c\r":
    _FOLD[_end] = 10


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined by piece ends, some megabytes at a time."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        size: Counter = Counter()
        for text, lang in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), strict=True):
            waiting[lang].append(text.as_py())
            size[lang] += len(waiting[lang][-1])
            if size[lang] > TOGETHER:
                yield lang, b"\n".join(waiting.pop(lang)).translate(_FOLD)
                del size[lang]
        for lang, texts in waiting.items():
            yield lang, b"\n".join(texts).translate(_FOLD)


def _walk(lang: str, data: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words of a text; per word, whether the next one continues its piece, and the pair's place in the table."""
    words = data.split()
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    salt = xxhash.xxh3_64_intdigest(lang)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word, salt) for word in numbers), np.uint64, len(numbers))[ids]
    raw = np.frombuffer(data, np.uint8)
    gap = (raw == 32) | (raw == 10)
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1]))) if len(raw) else np.zeros(0, np.int64)
    piece = np.searchsorted(np.flatnonzero(raw == 10), starts)
    places = ((hashes[:-1] * _MIX + hashes[1:]) * _MIX) >> np.uint64(65 - PLACES.bit_length())
    return words, piece[1:] == piece[:-1], places.astype(np.int64)


def _count_pairs(least: int):
    """A task's table of pair counts, in compressed blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(PLACES, np.int32)
        for lang, data in _portions(batches):
            _, joined, places = _walk(lang, data)
            table += np.bincount(places[joined], minlength=PLACES).astype(np.int32)
            # Larger counts say no more, and small numbers travel light.
            np.minimum(table, least, out=table)
        blocks = [(i, pa.compress(b.tobytes(), "zstd", asbytes=True)) for i, b in enumerate(table.reshape(BLOCKS, -1)) if b.any()]
        number, counts = zip(*blocks, strict=True) if blocks else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(counts, pa.binary())], names=["block", "counts"])

    return run


def _sum_pairs(least: int):
    """Per block one bit for each place: whether its pairs reach ``least`` together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = PLACES // BLOCKS
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(width, np.int64))
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[block] += np.frombuffer(pa.decompress(counts.as_py(), 4 * width, "zstd", asbytes=True), np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([np.packbits(s >= least).tobytes() for s in sums.values()], pa.binary())],
            names=["block", "bits"],
        )

    return run


def _count_edges(longest: int, frequent):
    """Partial counts of the edges that start at every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(np.frombuffer(frequent.value, np.uint8)).view(bool)
        edges: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in edges.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                     pa.array(counts.values(), pa.int64())],
                    names=["lang", "phrase", "a"],
                )
            edges.clear()

        for lang, data in _portions(batches):
            words, joined, places = _walk(lang, data)
            onward = np.concatenate((joined & table[places], np.zeros(longest, bool)))
            size = np.ones(len(words), np.int64)
            going = np.ones(len(words), bool)
            for i in range(longest - 1):
                going &= onward[i : i + len(words)]
                size += going
            counts = edges[lang]
            counts.update(words[i] for i in np.flatnonzero(size == 1).tolist())
            long = np.flatnonzero(size > 1)
            counts.update(b" ".join(words[i:end]) for i, end in zip(long.tolist(), (long + size[long]).tolist(), strict=True))
            if sum(map(len, edges.values())) > COUNTED:
                yield from flush()
        yield from flush()

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Occurrences ``a`` of all phrases up to ``longest`` words that reach ``least``, and ``n`` words per language.

    ``docs`` has a string ``text`` without nulls and a ``lang``.
    """
    spark = docs.sparkSession
    pairs = docs.mapInArrow(_count_pairs(least), "block int, counts binary").repartition("block")
    # One bit for each of PLACES, whatever the size of the corpus.
    bits = dict(pairs.mapInArrow(_sum_pairs(least), "block int, bits binary").collect())
    none = bytes(PLACES // BLOCKS // 8)
    frequent = spark.sparkContext.broadcast(b"".join(bytes(bits.get(i, none)) for i in range(BLOCKS)))
    edges = stored(
        docs.mapInArrow(_count_edges(longest, frequent), "lang string, phrase string, a bigint")
        .groupBy("lang", "phrase").agg(F.sum("a").alias("a")),
        "phrase_edges",
    )
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    flows = (
        edges.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size)).alias("words"))
        .groupBy("lang", _first_words("phrase", F.col("words")).alias("phrase"), "words").agg(F.sum("a").alias("a"))
        .where(F.col("a") >= least)
    )
    return stored(flows, "phrase_flows"), edges.groupBy("lang").agg(F.sum("a").alias("n"))


def _first_words(phrase: str, count: Column) -> Column:
    """The first ``count`` words, or the last ones if ``count`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), count)


def _unary(flows: DataFrame) -> DataFrame:
    """Phrases whose whole flow runs through one longer phrase."""
    last = F.col("words") - 1
    parts = F.array(_first_words("phrase", last), _first_words("phrase", -last))
    return (
        flows.where("words > 2").select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("longer"))
        .join(flows.select("lang", "phrase", "a"), ["lang", "phrase"]).where("longer >= a").select("lang", "phrase")
    )


def collocations(
    docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of every language by how much more often than chance their words meet.

    Words are what white space separates, lower-cased in A-Z; no phrase crosses
    ``.,;:!?`` or a line end. A phrase of 2 to ``longest`` words occurs ``a``
    times, ``least`` at least. Cut in two parts that occur ``l`` and ``r`` times
    among ``n`` words, it scores ``1000 a n / (l r)``, rounded down; the cut with
    the lowest score counts, the first of equals. Phrases that only occur inside
    one longer phrase are compacted into it. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores are ranked
    by ``a``, then by phrase.

    Null texts are empty, and a null language is ``und``. Repeated rows all count.
    """
    rows = docs.select(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
    )
    flows, totals = phrase_counts(rows, least, longest)
    cuts = (
        flows.where("words > 1").join(_unary(flows), ["lang", "phrase"], "left_anti")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .withColumn("first", _first_words("phrase", F.col("k"))).withColumn("rest", _first_words("phrase", F.col("k") - F.col("words")))
    )
    # Products of counts may pass 64 bits.
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "l", "r", "n")}
    score = F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"])
    scored = (
        cuts.join(flows.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(flows.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
        .select("lang", "phrase", "cut.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
