"""Document fingerprints: one-permutation MinHash with packed low-order bits.

The hashes of a document's shingles are dealt once into bins by their leading
bits, and each bin keeps its smallest. An empty bin copies the value of another
bin, found by a sequence of pseudo-random probes that is the same for every
document (optimal densification), so likeness estimates stay unbiased for short
texts. Only the low-order bits of each bin are kept; the estimate corrects for
bits that agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.llm.expressions import let, window_hashes, words

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
_SHIFT = 64 - BIN_BITS
_PER_LONG = 64 // KEPT_BITS
_PROBES = 12


def _numbers(values, kind: str) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _bins(hashes: Column) -> Column:
    """The smallest hash of each bin, null where a bin is empty.

    The largest value of every bin is added as a marker before sorting, so the
    first value of each run of equal leading bits is the bin's minimum or its
    marker.
    """
    markers = _numbers([(b << _SHIFT) + (1 << _SHIFT) - 1 for b in range(-BINS // 2, BINS // 2)], "bigint")
    firsts = let(
        F.sort_array(F.concat(hashes, markers)),
        lambda s: F.filter(
            s, lambda x, i: (i == 0) | (F.shiftright(F.get(s, i - 1), _SHIFT) != F.shiftright(x, _SHIFT))
        ),
    )
    full = F.lit((1 << _SHIFT) - 1)
    return F.transform(firsts, lambda x: F.when(x.bitwiseAND(full) != full, x))


def _densified(bins: Column) -> Column:
    """Fill each empty bin from the first non-empty bin that its probes meet.

    Values are mixed with their position, so that one value copied to many bins
    does not agree by chance in all of them at once.
    """

    def fill(b: Column) -> Column:
        filled = F.filter(b, lambda x: x.isNotNull())

        draw = random.Random(BINS)
        probes = [_numbers(draw.choices(range(BINS), k=BINS), "int") for _ in range(_PROBES)]
        factors = _numbers([draw.randrange(1, 1 << 20, 2) for _ in range(BINS)], "bigint")

        def each(values: Column) -> Column:
            def value(x: Column, i: Column) -> Column:
                rest = F.array_min(F.transform(values, lambda v: F.struct(F.xxhash64(v, i).alias("order"), v.alias("v"))))
                found = F.coalesce(x, *[F.get(b, F.get(p, i)) for p in probes], rest["v"], F.lit(0))
                return F.shiftright(found.bitwiseAND(F.lit((1 << 40) - 1)) * F.get(factors, i), 30)

            return F.transform(b, value)

        return let(filled, each)

    return let(bins, fill)


def fingerprint(text: Column) -> Column:
    """Packed fingerprint of a text, an array of longs.

    Equal texts have equal fingerprints. A text of fewer than five words is one
    shingle. Null and blank texts share the all-zero fingerprint.
    """

    def hashes(w: Column) -> Column:
        short = F.when(F.size(w) > 0, F.array(F.xxhash64(F.concat_ws(" ", w)))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(w) >= SHINGLE_WORDS, window_hashes(w, SHINGLE_WORDS)).otherwise(short)

    values = _densified(_bins(let(words(F.lower(text)), hashes)))
    return let(
        values,
        lambda v: F.transform(
            F.sequence(F.lit(0), F.lit(BINS - _PER_LONG), F.lit(_PER_LONG)),
            lambda start: F.aggregate(
                F.slice(v, start + 1, _PER_LONG),
                F.lit(0).cast("bigint"),
                lambda acc, x: F.shiftleft(acc, KEPT_BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))),
            ),
        ),
    )


def fingerprint_text(packed: Column) -> Column:
    """A packed fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    low = F.lit(int("0x" + "1" * _PER_LONG, 16)).cast("bigint")

    def differing(x: Column) -> Column:
        any_bit = x.bitwiseOR(F.shiftright(x, 1)).bitwiseOR(F.shiftright(x, 2)).bitwiseOR(F.shiftright(x, 3))
        return F.bit_count(any_bit.bitwiseAND(low))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + differing(x))
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), (1 - unequal / BINS - chance) / (1 - chance)))
