"""Best-fit packing of token pieces into sequences by a grouping genetic algorithm.

Pieces are dealt at random into blocks of bounded size. Several islands evolve
packings of each block independently, each in its own task. A child takes whole
well-filled sequences from one parent; sequences of the other parent that share
pieces with them are dissolved, and the displaced pieces go where they fit best.
Between epochs each island's best packing migrates to the next island.
"""

from __future__ import annotations

import random
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored
from pulsegrid.llm.token_pieces import token_pieces

BLOCK_PIECES = 4000
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
CHILDREN = 12

Packing = list[list[int]]


def best_fit(pieces: list[int], lengths: list[int], capacity: int, packing: Packing) -> Packing:
    """Put ``pieces``, longest first, where the least room is left; open sequences as needed."""
    packing = [list(s) for s in packing]
    room = sorted((capacity - sum(lengths[p] for p in s), i) for i, s in enumerate(packing))
    for piece in sorted(pieces, key=lambda p: -lengths[p]):
        size = lengths[piece]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, target = room.pop(at)
            packing[target].append(piece)
        else:
            free, target = capacity, len(packing)
            packing.append([piece])
        if free > size:
            insort(room, (free - size, target))
    return packing


def fitness(packing: Packing, lengths: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, those with fuller sequences."""
    return -len(packing), sum((sum(lengths[p] for p in s) / capacity) ** 2 for s in packing)


def crossover(one: Packing, other: Packing, lengths: list[int], capacity: int, draw: random.Random) -> Packing:
    """A child of ``one`` with a share of the fullest sequences of ``other``."""
    ranked = sorted(other, key=lambda s: -sum(lengths[p] for p in s))
    full = ranked[: max(1, len(ranked) // 2)]
    injected = draw.sample(full, max(1, len(full) // 4))
    taken = {p for s in injected for p in s}
    kept, displaced = [], []
    for sequence in one:
        if taken.isdisjoint(sequence):
            kept.append(sequence)
        else:
            displaced += [p for p in sequence if p not in taken]
    # The emptiest sequences are dissolved too, so that a child can need fewer.
    kept.sort(key=lambda s: -sum(lengths[p] for p in s))
    for _ in range(min(len(kept), 1 + len(kept) // 50)):
        displaced += kept.pop()
    return best_fit(displaced, lengths, capacity, injected + kept)


def evolve(lengths: list[int], capacity: int, seeds: list[Packing], draw: random.Random) -> Packing:
    """Evolve packings of one block and return the best."""
    pieces = list(range(len(lengths)))
    fewest = -(-sum(lengths) // capacity)
    people = seeds or [best_fit(pieces, lengths, capacity, [])]
    while len(people) < POPULATION and len(people[0]) > fewest:
        # A random tenth is placed first; the rest follows by best fit.
        first = draw.sample(pieces, len(pieces) // 10)
        start = best_fit(first, lengths, capacity, [])
        chosen = set(first)
        people.append(best_fit([p for p in pieces if p not in chosen], lengths, capacity, start))
    ranked = sorted(((fitness(x, lengths, capacity), i, x) for i, x in enumerate(people)), reverse=True)
    for born in range(CHILDREN):
        if len(ranked[0][2]) <= fewest or len(ranked) < 2:
            break
        one, other = draw.sample(ranked, 2)
        child = crossover(one[2], other[2], lengths, capacity, draw)
        ranked[-1] = max(ranked[-1], (fitness(child, lengths, capacity), -born - 1, child))
        ranked.sort(reverse=True)
    return ranked[0][2]


def _island(capacity: int):
    def run(key, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("no", ignore_index=True)
        seeds = []
        for column in ("own", "guest"):
            if rows[column].notna().all():
                seeds.append([list(g) for g in rows.groupby(column).indices.values()])
        draw = random.Random(f"{key} {len(seeds)}")
        lengths = rows["length"].tolist()
        packing = evolve(lengths, capacity, seeds, draw)
        own = np.zeros(len(rows), np.int64)
        for number, sequence in enumerate(packing):
            own[sequence] = number
        count, full = fitness(packing, lengths, capacity)
        return rows[["block", "island", "no", "length"]].assign(own=own, count=-count, full=full)

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Sequences hold at most ``capacity`` tokens and their pieces lie without
    gaps from offset 0. Rows are packed one by one, so repeated rows are fine;
    a piece longer than ``capacity`` or without length is an error of the
    caller. An empty table gives an empty result.
    """
    numbered = pieces.withColumn("_slot", F.rand(7)).withColumn("_row", F.monotonically_increasing_id())
    dealt = stored(numbered, "pieces")
    blocks = max(1, -(-dealt.where(F.col("length") < capacity).count() // BLOCK_PIECES))
    block = F.when(F.col("length") < capacity, F.floor(F.col("_slot") * blocks)).otherwise(F.lit(-1))
    placed = dealt.withColumn("_block", block.cast("bigint"))
    order = Window.partitionBy("_block").orderBy("_slot", "_row")
    # The search needs lengths only; the tokens move once, when their places are known.
    open_pieces = stored(
        placed.where("_block >= 0").select("_block", "_slot", "_row", "length").withColumn("_no", F.row_number().over(order)),
        "open_pieces",
    )
    state = open_pieces.select(
        F.col("_block").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.col("_no").alias("no"), "length", F.lit(None).cast("bigint").alias("own"), F.lit(None).cast("bigint").alias("guest"),
    )
    schema = "block bigint, island int, no int, length bigint, own bigint, count bigint, full double"
    for epoch in range(EPOCHS):
        best = stored(state.groupBy("block", "island").applyInPandas(_island(capacity), schema), "packings")
        if epoch + 1 < EPOCHS:
            guests = best.select(
                "block", ((F.col("island") + 1) % ISLANDS).alias("island"), "no", F.col("own").alias("guest")
            )
            state = best.drop("count", "full").join(guests, ["block", "island", "no"])
    winners = best.groupBy("block").agg(
        F.min_by("island", F.struct("count", -F.col("full"), "island")).alias("island")
    )
    chosen = best.join(winners, ["block", "island"], "left_semi").select(
        F.col("block").alias("_block"), F.col("no").alias("_no"), (F.col("block") * BLOCK_PIECES * 4 + F.col("own")).alias("sequence_id")
    )
    before = Window.partitionBy("sequence_id").orderBy("_no").rowsBetween(Window.unboundedPreceding, -1)
    places = open_pieces.join(chosen, ["_block", "_no"]).select(
        "_row", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint").alias("offset")
    )
    # The places are hashed, which spares sorting the rows that carry tokens.
    packed = placed.where("_block >= 0").join(places.hint("shuffle_hash"), "_row")
    alone = placed.where("_block < 0").withColumn("sequence_id", -1 - F.col("_row"))
    return packed.select(*pieces.columns, "sequence_id", "offset").unionAll(
        alone.select(*pieces.columns, "sequence_id", F.lit(0).cast("bigint").alias("offset"))
    )


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Tokenise documents and pack them: each piece with its place, its ``ids`` and their checksum ``ids_crc32``."""
    packed = pack_pieces(token_pieces(docs, tokenizer, capacity, with_ids=True), capacity)
    return packed.withColumnRenamed("row_id", "doc_id").withColumn("ids_crc32", F.crc32("ids"))


def sequence_tokens(packed: DataFrame) -> DataFrame:
    """The ids of each sequence in order, from packed pieces that carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(parts, F.lit(b"").cast("binary"), lambda acc, x: F.concat(acc, x["ids"])).alias("ids"),
    )
