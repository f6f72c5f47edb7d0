"""Document probabilities from a subword lattice language model.

A word can be split into vocabulary pieces in many ways. Instead of trusting
one split, the model sums the probabilities of all of them with a forward
recursion over the word's positions. Pieces never cross white space, so a
document's probability is the product over its words and its end.

The pieces come from an existing vocabulary file; their scores are estimated
from the training documents. A word seen in training has one path more, as a
piece of its own; the paths through vocabulary pieces share the probability
that a new word comes up (Witten-Bell). A word's probability does not depend on
where it stands, so it is computed once per distinct word. The most frequent words,
whose number is fixed, are looked up inside each task; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored

# Words that are looked up in memory instead of being joined.
FREQUENT_WORDS = 200_000
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
SPACE = "▁"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LOWER).split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words in all documents and in the training documents."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        total = seen[0] + seen[1]
        out = pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64()),
             pa.array([seen[1][w] for w in total], pa.int64())],
            names=["word", "n", "trained"],
        )
        for counter in seen:
            counter.clear()
        return out

    for batch in batches:
        texts = batch.column(0).cast(pa.binary())
        for text, train in zip(texts, batch.column(1).to_pylist(), strict=True):
            seen[bool(train)].update(_words(text.as_py()))
            if len(seen[0]) + len(seen[1]) > COUNTED_WORDS:
                yield flush()
    yield flush()


def _split_words(model: str):
    """Partial piece counts of the training words, each split in the vocabulary's usual way."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=model)
        counts = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            words = [w.decode() for w in batch.column(0).to_pylist()]
            for ids, n in zip(pieces.encode(words, num_threads=1), batch.column(1).to_pylist(), strict=True):
                for i in ids:
                    counts[i] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "n"])

    return run


class Lattice:
    """Natural log probabilities of words, summed over all their segmentations."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))

    def _spelled(self, letter: str) -> float:
        """Score of a letter that no piece has, written as bytes."""
        return sum(self.scores[f"<0x{b:02X}>"] for b in letter.encode())

    def word(self, word: str) -> float:
        text = SPACE + word
        forward = [0.0]
        find = self.scores.get
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - self.longest), end):
                score = find(text[start:end])
                if score is not None:
                    paths.append(forward[start] + score)
            if text[end - 1] not in self.scores:
                paths.append(forward[end - 1] + self._spelled(text[end - 1]))
            best = max(paths)
            forward.append(best if len(paths) == 1 else best + log(sum(exp(p - best) for p in paths)))
        return forward[-1]


def piece_scores(model: str, counts: dict[int, int]) -> dict[str, float]:
    """Smoothed log scores of the usable pieces of a vocabulary file."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    usable = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))]
    total = sum(counts.get(i, 0) + 1 for i in usable)
    return {pieces.id_to_piece(i): log((counts.get(i, 0) + 1) / total) for i in usable}


def _word_scores(scores, tokens: int, kinds: int):
    """Per distinct word its two log10 scores."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(scores.value)
        for batch in batches:
            trained = batch.column("trained")
            base = np.log10((trained.to_numpy() + 1) / (tokens + kinds + 1))
            spelled = np.array([lattice.word(w.decode()) for w in batch.column("word").to_pylist()])
            spelled += log(max(kinds, 1) / max(tokens + kinds, 1))
            with np.errstate(divide="ignore"):
                whole = np.log(trained.to_numpy() / max(tokens + kinds, 1))
            marginal = np.logaddexp(whole, spelled) / log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(trained.to_numpy() > 0), pa.array(base),
                 pa.array(marginal)],
                names=["word", "n", "known", "base", "marginal"],
            )

    return run


def _sum_frequent(frequent):
    """Per document the sums over frequent words, and the list of its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = frequent.value
        find = places.get
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = _words(text.as_py())
                at = np.array([find(w, -1) for w in words], np.int64)
                rest = [words[i] for i in np.flatnonzero(at < 0)]
                rows.append((len(words), *values[at[at >= 0]].sum(axis=0).tolist(), rest))
            n, known, base, marginal, rest = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(known, pa.float64()),
                 pa.array(base, pa.float64()), pa.array(marginal, pa.float64()), pa.array(rest, pa.list_(pa.binary()))],
                names=["row_id", "train", "n", "known", "base", "marginal", "rest"],
            )

    return run


def lattice_scores(
    docs: DataFrame, model: str, train: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document after learning from those for which ``train`` holds.

    ``model`` is the path of a vocabulary file that every executor can read.
    Words are lower-cased in A-Z; each document ends with one end token. Returns
    the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word unigrams) and ``score`` (the
    lattice model), both log10. Null and empty texts are an end token alone.
    Repeated rows each get a row; with no training rows all scores are smoothing.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("row_id"), F.col(text_col).cast("string").alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    words = stored(
        rows.select("text", "train").mapInArrow(_count_words, "word binary, n bigint, trained bigint")
        .groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")),
        "word_counts",
    )
    ends = rows.where("train").count()
    seen = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    tokens, kinds = seen[0] + ends, seen[1] + (ends > 0)
    # At most one row per vocabulary piece.
    pieces = (
        words.where("trained > 0").select("word", "trained").mapInArrow(_split_words(model), "piece bigint, n bigint")
        .groupBy("piece").agg(F.sum("n")).collect()
    )
    scores = piece_scores(model, {p: n for p, n in pieces})
    end_score = log10((ends + 1) / (tokens + kinds + 1))
    scored = stored(
        words.mapInArrow(
            _word_scores(spark.sparkContext.broadcast(scores), tokens, kinds),
            "word binary, n bigint, known boolean, base double, marginal double",
        ),
        "word_scores",
    )
    top = scored.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    frequent = spark.sparkContext.broadcast(
        ({bytes(w): i for i, w in enumerate(top["word"])}, top[["known", "base", "marginal"]].to_numpy(float))
    )
    summed = stored(
        rows.select("row_id", "text", "train").mapInArrow(
            _sum_frequent(frequent),
            f"row_id {docs.schema[id_col].dataType.simpleString()}, train boolean, n bigint, known double, "
            "base double, marginal double, rest array<binary>",
        ).withColumn("line", F.monotonically_increasing_id()),
        "document_sums",
    )
    others = (
        summed.select("line", F.explode("rest").alias("word")).join(scored, "word").groupBy("line")
        .agg(F.count_if("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("marginal").alias("more_marginal"))
    )

    def total(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0))

    return summed.drop("rest").join(others, "line", "left").select(
        F.col("row_id").alias(id_col),
        (~F.col("train")).alias("held_out"),
        (F.col("n") + 1).alias("n_tokens"),
        (total("known") + int(ends > 0)).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (total("base") + end_score).alias("base_score"),
        (total("marginal") + end_score).alias("score"),
    )
