"""Exact n-gram Jaccard self-join that returns groups of linked documents.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Candidates come from adaptive multi-match prefixes: with shingles
in one global order, rarest first, two sets that share ``o`` shingles share at
least ``m`` of them within their first ``size - required_overlap + m``. Each
document chooses its own ``m`` from the estimated number of documents that
its prefix would meet, and a pair is verified only when it shares as many
prefix shingles as the smaller ``m`` of the two.

Steps, all of them spread over the cluster:

1. Documents with equal shingle sets form one class, so copies cost nothing.
   The same scan counts shingles in a hashed table of fixed size. The table
   gives the global order and the cost estimates; being hashed makes it
   approximate, which affects speed and never the result.
2. Prefix shingles are shuffled; those held by one class only are dropped.
3. Every class is verified against a few pivots it shares shingles with, in two
   rounds. This joins large groups of near copies without comparing all their
   members.
4. Sets that meet a large group are rewritten as their differences from the
   group's centre. Near copies share the centre's shingles but few differences,
   so the prefixes of the differences leave few pairs to look at.
5. Every remaining pair of classes that shares enough prefix shingles and is
   not yet in one group is verified. Nothing is capped, so no link that could
   join two groups is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components, merged_components, partial_components
from pulsegrid.llm.shingles import mix, shingle_sets
from pulsegrid.llm.storage import stored

# Size of the hashed shingle count table, and the slices it travels in.
COUNTERS = 1 << 20
SLICES = 64
# Largest number of shared prefix shingles that a document may ask for.
MAX_MATCHES = 16
# Other documents that any shingle is expected to meet at least.
LEAST_EXPECTED = 0.05
# Cost of verifying one pair, in units of reading one list entry.
VERIFY_COST = 20.0
# Expected list length above which a shingle's list is split over several tasks.
LIST_ROWS = 1_000_000
# Members of a list's main group that the others are verified against in one round.
PIVOTS = 4
# Rounds of pivots before the remaining pairs are compared.
PIVOT_ROUNDS = 2
# Sets that meet one group from which on they are compared by their differences from its centre.
LARGE_GROUP = 50
# Members that vote on a group's centre.
VOTERS = 15
# Sets already emitted by a task are remembered up to this many.
REMEMBERED = 500_000

# 64-bit words of a set's parity bits.
PARITY_WORDS = 8
_PARITIES = [f"parity{i}" for i in range(PARITY_WORDS)]

_CHECK_SEED = np.uint64(0xD6E8FEB86659FD93)


def _digests(shingles: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit digests of a set of shingle hashes."""
    key = np.add.reduce(mix(shingles + np.uint64(1)))
    check = np.add.reduce(mix(shingles ^ _CHECK_SEED))
    return int(key.view(np.int64)), int(check.view(np.int64))


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each hash bucket whether the set has an odd number of shingles in it, as packed bits.

    Two sets differ by at least as many shingles as their parities differ by bits.
    """
    buckets = 64 * PARITY_WORDS
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % buckets, minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _scan(width: int):
    """Per task: a row with size and digests for each document, then its shingle counts."""
    schema = pa.schema(
        [("row_id", pa.int64()), ("size", pa.int64()), ("key", pa.int64()), ("check", pa.int64()),
         ("slice", pa.int32()), ("counts", pa.binary()), *[(p, pa.int64()) for p in _PARITIES]]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            rows, parities = [], [np.zeros((0, PARITY_WORDS), np.int64)]
            for shingles in shingle_sets(_texts(batch.column(1)), width):
                parities.append(_parities(shingles)[None])
                np.add.at(counts, (shingles & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                rows.append((len(shingles), *_digests(shingles)))
            n = len(rows)
            sizes, keys, checks = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(checks, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()),
                 *map(pa.array, np.concatenate(parities).T)],
                schema=schema,
            )
        parts = [zlib.compress(part.tobytes(), 1) for part in np.split(counts, SLICES)]
        nulls = [pa.nulls(SLICES, pa.int64())] * 4
        yield pa.RecordBatch.from_arrays(
            [*nulls, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary()),
             *[pa.nulls(SLICES, pa.int64())] * PARITY_WORDS],
            schema=schema,
        )

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the count slices of a task, one at a time."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
            totals[piece] = totals.get(piece, 0) + values.astype(np.uint64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals.keys(), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
        names=["slice", "counts"],
    )


def _required_overlap(size: int, percent: int) -> int:
    """Fewest shared shingles with which a set of ``size`` can reach the threshold."""
    return -(-percent * size // 100)


def choose_prefix(expected: np.ndarray, size: int, percent: int) -> tuple[int, int]:
    """Prefix length and required matches with the least estimated cost.

    ``expected`` holds, in prefix order, how many other documents each shingle
    is expected to meet. A prefix that asks for ``m`` matches reads all its
    lists, and verifies at most one m-th of the entries read.
    """
    need = _required_overlap(size, percent)
    shortest = size - need + 1
    most = min(MAX_MATCHES, need)
    read = np.cumsum(expected[: shortest + most - 1])[shortest - 1 :]
    cost = read * (1.0 + VERIFY_COST / np.arange(1, len(read) + 1))
    matches = int(np.argmin(cost)) + 1
    return shortest + matches - 1, matches


def _prefixes(counts, width: int, percent: int):
    """Per task: the prefix shingles of each distinct set it holds."""
    schema = pa.schema([("shingle", pa.int64()), ("part", pa.int32()), ("key", pa.int64()), ("matches", pa.int32()),
                        ("size", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        usual = float(np.median(frequency))
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for shingles in shingle_sets(_texts(batch.column(0)), width):
                if not len(shingles):
                    continue
                digests = _digests(shingles)
                if digests in seen:
                    continue
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(digests)
                found = frequency[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.argsort(found, kind="stable")
                expected = np.maximum(found[order] - 2 * usual - 1, LEAST_EXPECTED)
                length, matches = choose_prefix(expected, len(shingles), percent)
                chosen = order[:length]
                parts = (found[chosen] // LIST_ROWS).astype(np.int64) + 1
                out.append(
                    (shingles[chosen].view(np.int64), (digests[0] % parts).astype(np.int32) * (parts > 1) - (parts == 1),
                     np.full(length, digests[0]), np.full(length, matches, np.int32),
                     np.full(length, len(shingles), np.int32))
                )
            if out:
                columns = [np.concatenate(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

    return run


def _set_rows(width: int):
    """Per task: the packed shingle set of each document whose text has the expected digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            keep, packed = [], []
            nodes = batch.column(1).to_pylist()
            for place, (node, s) in enumerate(zip(nodes, shingle_sets(_texts(batch.column(0)), width), strict=True)):
                digests = node["key"], node["check"]
                if digests not in seen and _digests(s) == digests:
                    keep.append(place)
                    packed.append(s.tobytes())
                    seen.add(digests)
            chosen = batch.column(1).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([chosen, pa.array(packed, pa.binary())], names=["node", "packed"])

    return run


def _sets_of(keys: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The packed shingle sets of the classes with these keys, read from one document each."""
    # Being stored, this table has a known size, so that Spark shuffles the texts only if it is too large to broadcast.
    wanted = stored(
        classes.join(keys.distinct(), "key", "left_semi").select(
            F.col("first").alias("row_id"), F.struct(F.col("first").alias("row_id"), "key", "check").alias("node")
        ),
        "wanted_sets",
    )
    node = "struct<row_id: bigint, key: bigint, check: bigint>"
    return stored(
        docs.join(wanted, "row_id").select("text", "node")
        .mapInArrow(_set_rows(width), f"node {node}, packed binary").dropDuplicates(["node"])
        .select(F.col("node.key").alias("key"), "node", "packed"),
        "shingle_sets",
    )


def _similar(percent: int):
    """Per task: keep the pairs whose sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a = np.frombuffer(left.as_buffer(), np.uint64)
                b = np.frombuffer(right.as_buffer(), np.uint64)
                common = 0
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of keys whose shingle sets are similar, as links between classes."""
    left = sets.select(F.col("key").alias("key_a"), F.col("node").alias("a"), F.col("packed").alias("set_a"))
    right = sets.select(F.col("key").alias("key_b"), F.col("node").alias("b"), F.col("packed").alias("set_b"))
    node = sets.schema["node"].dataType.simpleString()
    return (
        pairs.join(left, "key_a").join(right, "key_b").select("a", "b", "set_a", "set_b")
        .mapInArrow(_similar(percent), f"a {node}, b {node}")
    )


def _keys_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("key_a", "key_b")).alias("key"))


def _with_sets(sets: DataFrame | None, keys: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``sets`` and those of ``keys`` besides."""
    if sets is None:
        return _sets_of(keys, classes, docs, width)
    return sets.unionAll(_sets_of(keys.join(sets.select("key"), "key", "left_anti"), classes, docs, width))


def _mixed_lists(lists: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """List entries with their group, for lists that hold several groups.

    ``main`` is the group with the most members in the list, and ``pivots`` some
    of those members, others in each turn.
    """
    rows = lists.join(groups, "key", "left").select(
        "shingle", "key", "matches", "size", F.coalesce("grp", "key").alias("grp")
    )
    drawn = [F.min_by("key", F.xxhash64("key", F.lit(turn * PIVOTS + i))) for i in range(PIVOTS)]
    main = (
        rows.groupBy("shingle", "grp").agg(F.count("*").alias("n"), F.array(*drawn).alias("first"))
        .groupBy("shingle")
        .agg(F.max_by(F.struct("grp", "first"), F.struct("n", "grp")).alias("most"), F.count("*").alias("groups"))
        .where("groups > 1").select("shingle", F.col("most.grp").alias("main"), F.col("most.first").alias("pivots"))
    )
    return rows.join(main, "shingle")


def _nearest_pivots(entries: DataFrame) -> DataFrame:
    """For each key and draw the pivot with which it shares most prefix shingles, if they are enough."""
    return (
        entries.select("key", "matches", F.posexplode("pivots").alias("draw", "pivot"))
        .groupBy("key", "draw", "pivot").agg(F.count("*").alias("shared"), F.max("matches").alias("matches"))
        .where("shared >= matches")
        .groupBy("key", "draw").agg(F.max_by("pivot", F.struct("shared", "pivot")).alias("key_b"))
        .select(F.col("key").alias("key_a"), "key_b").distinct()
    )


def _centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group its voters' shingles, ascending, with votes for less votes against; lone votes are left out."""
    for batch in batches:
        shingles, margins = [], []
        for voters in batch.column("voters"):
            sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in voters.values]
            held, votes = np.unique(np.concatenate(sets), return_counts=True)
            counted = (votes > 1) | (len(sets) == 1)
            shingles.append(held[counted].tobytes())
            margins.append((2 * votes - len(sets))[counted].astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("main"), pa.array(shingles, pa.binary()), pa.array(margins, pa.binary())],
            names=["main", "held", "margins"],
        )


def differences(shingles: np.ndarray, held: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """The shingles by which a set differs from a centre, those that few members are expected to share first.

    The centre holds the shingles with a positive margin. The order is the same
    for all sets: shingles without votes, then those with the clearest vote.
    """
    if not len(held):
        return shingles
    at = np.minimum(np.searchsorted(held, shingles), len(held) - 1)
    known = held[at] == shingles
    has = np.zeros(len(held), bool)
    has[at[known]] = True
    differs = np.flatnonzero((margins > 0) != has)
    ranked = differs[np.argsort(-np.abs(margins[differs]), kind="stable")]
    return np.concatenate([shingles[~known], held[ranked]])


def _near_centre(percent: int):
    """Per task: differences from the centre, for sets that share at least half of their union with it.

    ``excess`` is 100 + percent times the differences, less 100 - percent times
    the size. Two sets are similar when the sum of both excesses is at most
    2 * (100 + percent) times the number of differences that they share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, excess, found = [], [], []
            columns = [batch.column(c) for c in ("packed", "held", "margins")]
            for place, (packed, held, margins) in enumerate(zip(*columns, strict=True)):
                own = np.frombuffer(packed.as_buffer(), np.uint64)
                votes = np.frombuffer(margins.as_buffer(), np.int32)
                apart = differences(own, np.frombuffer(held.as_buffer(), np.uint64), votes)
                if 3 * len(apart) <= len(own) + np.count_nonzero(votes > 0):
                    keep.append(place)
                    excess.append((100 + percent) * len(apart) - (100 - percent) * len(own))
                    found.append(apart.view(np.int64))
            chosen = batch.select(["main", "key", "grp", "size"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array(excess, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                names=["main", "key", "grp", "size", "excess", "apart"],
            )

    return run


def _met_groups(mixed: DataFrame) -> DataFrame:
    """Large main groups with the sets that meet them in any list, and the group's ``voters``."""
    met = mixed.select("main", "key", "grp", "size").distinct()
    drawn = [F.min_by("key", F.when(F.expr("grp = main"), F.xxhash64("key", F.lit(i)))) for i in range(VOTERS)]
    large = met.groupBy("main").agg(F.count("*").alias("n"), F.array_distinct(F.array(*drawn)).alias("voters"))
    return stored(met.join(large.where(F.col("n") >= LARGE_GROUP).drop("n"), "main"), "met_groups")


def _near_sets(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The sets near the centre of a large group that they meet, as differences from it."""
    packed = sets.select("key", "packed")
    voters = met.groupBy("main").agg(F.first("voters").alias("voters")).select("main", F.explode("voters").alias("key"))
    centres = stored(
        voters.join(packed, "key").groupBy("main").agg(F.collect_list("packed").alias("voters"))
        .mapInArrow(_centres, "main bigint, held binary, margins binary"),
        "centres",
    )
    return stored(
        met.drop("voters").join(packed, "key").join(centres, "main")
        .mapInArrow(_near_centre(percent), "main bigint, key bigint, grp bigint, size int, excess bigint, apart array<bigint>"),
        "near_sets",
    )


def _parity_check(percent: int):
    """Whether the parities of ``a`` and ``b`` differ by no more bits than similar sets may differ by shingles."""
    overlap = F.expr(f"({percent} * (a.size + b.size) + {99 + percent}) div {100 + percent}")
    bits = sum(F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in _PARITIES)
    return bits <= F.col("a.size") + F.col("b.size") - 2 * overlap


def _pairs_near_centre(near: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Pairs of keys in different groups that may be similar, among the sets near one centre.

    Sets whose excess does not outweigh that of the set with the least are
    similar to that one, so they need no other partner. All other pairs must
    share differences, at least one for each 2 * (100 + percent) of the sum of
    their excesses, and so one within the prefixes that this leaves.
    """
    least = near.groupBy("main").agg(F.min(F.struct("excess", "key", "grp")).alias("least"))
    rows = near.join(least, "main").join(parities, "key")
    close = rows.where("excess + least.excess <= 0 and grp != least.grp").select(
        F.least("key", "least.key").alias("key_a"), F.greatest("key", "least.key").alias("key_b")
    )
    unit = 2 * (100 + percent)

    def prefixes(side: DataFrame, excess: str, name: str) -> DataFrame:
        length = F.expr(f"cast(greatest(0, size(apart) + 1 - ({excess} + {unit - 1}) div {unit}) as int)")
        return side.select(
            "main", F.struct("key", "grp", "size", (F.expr("excess + least.excess > 0")).alias("open"), *_PARITIES).alias(name),
            F.explode(F.slice("apart", 1, length)).alias("shingle"),
        )

    left = prefixes(rows.where("excess + least.excess > 0"), "(excess + least.excess)", "a")
    right = prefixes(rows, "(excess + 1 - least.excess)", "b")
    pairs = (
        left.join(right, ["main", "shingle"])
        .where("a.grp != b.grp and (not b.open or a.key < b.key)")
        .where(f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)")
        .where(_parity_check(percent))
        .select(F.least("a.key", "b.key").alias("key_a"), F.greatest("a.key", "b.key").alias("key_b"))
    )
    return close.unionAll(pairs).distinct()


def _open_pairs(mixed: DataFrame, percent: int) -> DataFrame:
    """Pairs of keys in different groups that share enough prefix shingles.

    In each list the main group is only compared with members of other groups,
    never with itself, and two sets near the main group's centre are left to
    ``_pairs_near_centre``. Of two sets, let the first be the one whose prefix
    ends earlier in the global order. What they share beyond it lies outside the
    first's prefix, so the prefixes must share the rest of the overlap that
    their sizes ask for. That is at least the smaller number of matches. Pairs
    whose parities differ by more bits than similar sets may differ by shingles
    are left out before they are counted.
    """
    columns = ["key", "grp", "size", *_PARITIES, F.expr(f"({percent} * size + 99) div 100 - matches").alias("outside")]
    minor = mixed.where("grp != main").select("shingle", "near", F.struct(*columns).alias("a"))
    other = mixed.select("shingle", "main", "near", F.struct(*columns).alias("b"))
    overlap = F.expr(f"({percent} * (a.size + b.size) + {99 + percent}) div {100 + percent}")
    met = minor.where("not near").drop("near").join(other.drop("near"), "shingle").unionAll(
        minor.where("near").drop("near").join(other.where("not near").drop("near"), "shingle")
    )
    return (
        met.where("a.grp != b.grp and (b.grp = main or a.key < b.key)")
        .where(f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)")
        .where(_parity_check(percent))
        .select(
            F.least("a.key", "b.key").alias("key_a"), F.greatest("a.key", "b.key").alias("key_b"),
            (overlap - F.greatest("a.outside", "b.outside")).alias("needed"),
        )
        .groupBy("key_a", "key_b", "needed").count().where("count >= needed").select("key_a", "key_b")
    )


def ngram_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their word shingles.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its
    shingle set) and ``component_id`` (the smallest id that a chain of links
    reaches, its own included). Ids are integers.

    Null or empty texts have no shingles and link with nothing. Rows with a
    null id get a null component and take no part in linking. Copies of a row
    each get a result row. Rows that repeat an id with another text are
    separate documents. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).cast("bigint").alias("row_id"), F.col(text_col).cast("string").alias("text"))
    scanned = stored(
        narrow.mapInArrow(
            _scan(width),
            "row_id bigint, size bigint, key bigint, check bigint, slice int, counts binary, "
            + ", ".join(f"{p} bigint" for p in _PARITIES),
        ),
        "shingle_scan",
    )
    members = scanned.where("slice is null").select("row_id", "size", "key", "check")
    sums = (
        scanned.where("slice is not null").select("slice", "counts")
        .repartition(SLICES, "slice").mapInArrow(_add_counts, "slice int, counts binary")
    )
    table = np.zeros((SLICES, COUNTERS // SLICES))
    for row in sums.collect():
        table[row["slice"]] = np.frombuffer(row["counts"], np.uint64)
    counts = spark.sparkContext.broadcast(table.ravel())

    in_list = Window.partitionBy("shingle", "part")
    lists = stored(
        narrow.where("row_id is not null").select("text")
        .mapInArrow(_prefixes(counts, width, percent), "shingle bigint, part int, key bigint, matches int, size int")
        .withColumn("pivot", F.min("key").over(in_list))
        .withColumn("last", F.max("key").over(in_list))
        .where("pivot != last or part >= 0")
        .select("shingle", "key", "matches", "size", "pivot")
        .distinct(),
        "shingle_lists",
    )
    classes = (
        members.where("size > 0 and row_id is not null").groupBy("key", "check").agg(F.min("row_id").alias("first"))
    )
    sets, links, entries = None, None, lists.where("key != pivot").withColumn("pivots", F.array("pivot"))
    for turn in range(PIVOT_ROUNDS):
        pairs = stored(_nearest_pivots(entries), "pairs")
        sets = _with_sets(sets, _keys_of(pairs), classes, narrow, width)
        new = stored(_verified(pairs, sets, percent), "links")
        links = new if links is None else links.unionAll(new)
        # Groups only choose the next pivots until the last round, so parts of components do.
        linked = connected_components(links) if turn == PIVOT_ROUNDS - 1 else partial_components(links)
        groups = stored(linked.select(F.col("node.key").alias("key"), F.col("label.key").alias("grp")), "groups")
        mixed = _mixed_lists(lists, groups, turn)
        entries = mixed.where("grp != main")
    parities = scanned.where("size > 0 and row_id is not null").groupBy("key").agg(*[F.min(p).alias(p) for p in _PARITIES])
    met = _met_groups(mixed)
    sets = _with_sets(sets, met.select("key"), classes, narrow, width)
    near = _near_sets(met, sets, percent)
    marked = mixed.join(near.select("main", "key", F.lit(True).alias("near")), ["main", "key"], "left")
    rest = stored(
        _open_pairs(marked.withColumn("near", F.coalesce("near", F.lit(False))).join(parities, "key"), percent)
        .unionAll(_pairs_near_centre(near, parities, percent)).distinct(),
        "pairs",
    )
    more = stored(_verified(rest, _with_sets(sets, _keys_of(rest), classes, narrow, width), percent), "links")
    found = merged_components(linked, more).select(
        F.col("node.key").alias("key"), F.col("node.check").alias("check"), F.col("label.row_id").alias("smallest")
    )
    named = classes.join(found, ["key", "check"], "left").select(
        "key", "check", F.coalesce("smallest", "first").alias("smallest")
    )
    return members.join(named, ["key", "check"], "left").select(
        F.col("row_id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.when(F.col("row_id").isNotNull(), F.col("smallest")))
        .otherwise(F.col("row_id")).alias("component_id"),
    )
