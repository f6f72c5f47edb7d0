"""Spelling variants: words that differ by one letter, led to their usual form.

A word's letter counts form a vector. One replaced letter moves it by a squared
distance of two, one letter more or less by one. So only words of equal or
adjacent length at most that far apart need to be compared letter by letter,
and the distances of a whole block of words come from one matrix product.

Blocks stay small because a single edit leaves one half of a word as it was.
Every word joins the block of its first half and that of its second half, once
for its own length and once for words that are a letter shorter. Small blocks
are gathered to a fixed size; large ones are cut into tiles that meet pairwise.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form occurs at least this many times as often as its variant.
LEAD = 5
# Words in a block, words that meet a block in one product, and words that a task counts before it hands them on.
BLOCK, STRIPE = 16_000, 1000
COUNTED = 300_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _count_words(least_letters: int):
    """Partial counts of the words in all texts."""
    word = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(word.findall((text.as_py() or b"").translate(_LOWER).decode()))
                if len(seen) > COUNTED:
                    yield flush()
        yield flush()

    return run


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of at least ``least_letters`` letters with their occurrences ``n``, at least ``least_count``."""
    texts = docs.select(F.col(text_col).cast("string"))
    counts = texts.mapInArrow(_count_words(least_letters), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Per word how often it has each of a-z and À-ÿ."""
    letters = np.where(codes < 192, codes - 97, codes - 192 + 26).astype(np.int64) + 90 * np.arange(len(codes))[:, None]
    counts = np.bincount(letters.ravel(), minlength=90 * len(codes)).reshape(-1, 90)
    # Single precision holds the squares of up to 2000 letters exactly.
    return counts.astype(np.float32 if codes.shape[1] <= 2000 else np.float64)


def _near(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of two letter matrices that one edit tells apart, and where it is.

    The words of ``b`` are as long as those of ``a``, or a letter longer.
    """
    longer = b.shape[1] - a.shape[1]
    x, y = _letter_counts(a), _letter_counts(b)
    distance = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    i, j = np.nonzero(distance == (1 if longer else 2))
    size = a.shape[1]
    differs = a[i] != b[j, :size]
    first = np.where(differs.any(1), differs.argmax(1), size)
    if longer:
        shifted = a[i] != b[j, 1:]
        last = np.where(shifted.any(1), size - 1 - shifted[:, ::-1].argmax(1), -1)
        one = last < first
    else:
        one = differs.sum(1) == 1
    return i[one], j[one], first[one]


def _near_pairs(rows: pa.Table) -> pa.Table:
    """The near pairs of a block: words marked ``left`` against those marked ``right``."""
    words, n, size, side, left, right = (rows[c].to_numpy() for c in ("word", "n", "size", "side", "left", "right"))
    length = np.array([len(w) for w in words])
    found = [(words[:0], words[:0], n[:0])]

    def letters(which: np.ndarray) -> np.ndarray:
        return np.array(words[which].tolist()).view(np.uint32).reshape(len(which), -1)

    for own, half in sorted({*zip(size.tolist(), side.tolist(), strict=True)}):
        block = (size == own) & (side == half)
        ours = np.flatnonzero(block & left)
        for longer in (0, 1):
            theirs = np.flatnonzero(block & right & (length == own + longer))
            if not (ours.size and theirs.size):
                continue
            b = letters(theirs)
            for start in range(0, len(ours), STRIPE):
                some = ours[start : start + STRIPE]
                i, j, edit = _near(letters(some), b)
                # A pair may share both halves' blocks; it counts where the edit leaves the shared half alone.
                here = (edit >= own // 2) == (half == 0)
                one, other = some[i[here]], theirs[j[here]]
                # Words of equal length meet in both orders.
                for x, y in ((one, other), (other, one))[: 1 + longer]:
                    found.append((words[x], words[y], n[y]))
    word, near, near_n = map(np.concatenate, zip(*found, strict=True))
    return pa.table({"word": pa.array(word, pa.string()), "near": pa.array(near, pa.string()), "near_n": pa.array(near_n)})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` that one edit tells apart, in both directions, with ``near_n``.

    ``words`` holds distinct lower-case ``word`` and ``n``.
    """
    blocks = []
    for longer in (0, 1):
        size = F.length("word") - longer
        half = F.floor(size / 2).cast("int")
        first, second = F.substring("word", F.lit(1), half), F.substring("word", half + longer + 1, size)
        for side, part in enumerate((first, second)):
            blocks.append(F.struct(
                size.alias("size"), F.lit(side).alias("side"), F.xxhash64(size, F.lit(side), part).alias("half"),
                F.lit(not longer).alias("own"),
            ))
    placed = words.select("word", "n", F.explode(F.array(*blocks)).alias("block")).select("word", "n", "block.*")
    sizes = placed.groupBy("half").count().where(F.col("count") > BLOCK)
    bins = 1 + len(blocks) * words.count() // BLOCK
    placed = placed.join(sizes, "half", "left").withColumn(
        "tiles", F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    ).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    tile, every = F.col("tile"), F.sequence(F.lit(0), F.col("tiles") - 1)

    def meet(a, b, left, right):
        return F.struct(a.alias("a"), b.alias("b"), left.alias("left"), right.alias("right"))

    no, yes = F.lit(False), F.lit(True)
    lefts = F.when(F.col("own"), F.transform(every, lambda t: meet(tile, t, yes, t == tile))).otherwise(
        F.array(meet(tile, tile, no, yes))
    )
    rights = F.transform(F.filter(every, lambda t: t != tile), lambda t: meet(t, tile, no, yes))
    # Halves with few words share a block; one with many has blocks of its own.
    block = F.when(F.col("count").isNull(), F.pmod("half", F.lit(bins))).otherwise(F.col("half"))
    return (
        placed.select("word", "n", "size", "side", block.alias("block"), F.explode(F.concat(lefts, rights)).alias("meet"))
        .select("word", "n", "size", "side", "block", "meet.*").groupBy("block", "a", "b")
        .applyInArrow(_near_pairs, "word string, near string, near_n bigint")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one, doubling the distance each time."""
    links = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "form_links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(links.join(onward, "root", "left"), "form_links")
        if reached.where("next IS NOT NULL").isEmpty():
            return links
        links = reached.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, lead: int = LEAD
) -> DataFrame:
    """Every word of the texts with the form that it is probably a variant of.

    Words are runs of A-Z, a-z and À-ÿ with at least ``least_letters`` letters,
    lower-cased in A-Z, that occur ``least_count`` times or more. Two are near if
    one inserted, deleted or replaced letter tells them apart. A word's ``form``
    is its most frequent near word, the first of equals, if that occurs ``lead``
    times as often. Returns ``word``, ``form``, ``root`` (the last form that
    forms lead to, or the word itself), ``n``, ``n_near`` and ``form_n``.

    Null texts have no words, and repeated rows all count.
    """
    words = stored(count_words(docs, text_col, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.rank") >= lead * F.col("n")
    forms = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
            F.when(leads, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
