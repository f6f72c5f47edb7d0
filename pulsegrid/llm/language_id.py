"""Language identification that trusts no single segmentation.

A fixed vocabulary of subword pieces is shared by all languages. Each language
has its own piece probabilities. A word's probability in a language is the sum
over all its segmentations into pieces, found by a forward recursion over its
letters; a text's is the product over its words. The language with the highest
posterior wins.

Training is expectation-maximisation: a forward and a backward recursion give
the expected use of every piece in every training word. The tasks only hand on
those sums, at most one row per language and piece, so neither texts nor words
are shuffled.

Only letters count, in lower case. Words of more than ``STRETCH`` letters are
read in stretches of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "▁"
STRETCH = 32
# Share of the piece probabilities that is spread evenly, so that no word is impossible.
EVEN_SHARE = 0.001
# Passes over the training documents.
ROUNDS = 1
UNDECIDED = "und"
# Numbers that a task holds for the words it segments together, and for those it remembers.
TOGETHER = 2_000_000
REMEMBERED = 4_000_000
_LETTERS = regex.compile(r"\p{L}+")


class Pieces:
    """The vocabulary's lower-case pieces as a letter tree that many words walk together."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_file=model)
        ids = range(vocabulary.get_piece_size())
        usable = [vocabulary.id_to_piece(i) for i in ids if not (vocabulary.is_control(i) or vocabulary.is_byte(i))]
        usable = [p for p in usable if p.lower() == p and p.replace(START, "", 1).isalpha()]
        # Piece 0 stands for any letter that no piece has.
        self.count = 2 + len(usable)
        self.single = np.zeros(0x110000, np.int32)
        self.single[ord(START)] = 1
        longer = [(p, i) for i, p in enumerate(usable, 2) if len(p) > 1]
        letters = sorted({c for p, _ in longer for c in p})
        self.letter = np.zeros(0x110000, np.int16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        for i, piece in enumerate(usable, 2):
            if len(piece) == 1:
                self.single[ord(piece)] = i
        nodes: dict[str, int] = {"": 0}
        for piece, _ in longer:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self.next = np.zeros((len(nodes), len(letters) + 1), np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.next[nodes[prefix[:-1]], self.letter[ord(prefix[-1])]] = node
        self.piece = np.zeros(len(nodes), np.int32)
        self.piece[[nodes[p] for p, _ in longer]] = [i for _, i in longer]

    def arcs(self, words: list[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces found in the words: (start, end, numbers of the words, pieces), by start."""
        width = max(map(len, words))
        points = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        letters = self.letter[points]
        found = []
        for start in range(width):
            rows = np.flatnonzero(points[:, start])
            found.append((start, start + 1, rows, self.single[points[rows, start]]))
            node = self.next[0, letters[rows, start]]
            rows, node = rows[node > 0], node[node > 0]
            for end in range(start + 1, width):
                node = self.next[node, letters[rows, end]]
                rows, node = rows[node > 0], node[node > 0]
                if not rows.size:
                    break
                piece = self.piece[node]
                if (piece > 0).any():
                    found.append((start, end + 1, rows[piece > 0], piece[piece > 0]))
        return found


def _forward(arcs, count: int, width: int, probability: np.ndarray) -> np.ndarray:
    """Per word, position and language, the probability of all ways to get there."""
    reached = np.zeros((width + 1, count, probability.shape[1]))
    reached[0] = 1
    for start, end, rows, pieces in arcs:
        reached[end, rows] += reached[start, rows] * probability[pieces]
    return reached


def _portions(words: list[str], languages: int) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
    """The letters of the words in groups of similar length: (numbers of the words, stretches, lengths)."""
    stretches = [
        (n, part[i : i + STRETCH])
        for n, word in enumerate(words)
        for part in map(START.__add__, _LETTERS.findall(word))
        for i in range(0, len(part), STRETCH)
    ]
    stretches.sort(key=lambda s: len(s[1]))
    together = 1 + TOGETHER // (STRETCH * max(1, languages))
    for i in range(0, len(stretches), together):
        numbers, parts = zip(*stretches[i : i + together], strict=True)
        yield np.array(numbers), list(parts), np.array([len(p) for p in parts])


def word_scores(tree: Pieces, words: list[str], probability: np.ndarray) -> np.ndarray:
    """Natural log probability of each word's letters in each language, over all segmentations."""
    scores = np.zeros((len(words), probability.shape[1]))
    for numbers, parts, lengths in _portions(words, probability.shape[1]):
        reached = _forward(tree.arcs(parts), len(parts), lengths.max(), probability)
        np.add.at(scores, numbers, np.log(reached[lengths, np.arange(len(parts))]))
    return scores


def expected_pieces(tree: Pieces, words: list[str], counts: np.ndarray, probability: np.ndarray) -> np.ndarray:
    """Expected uses of every piece in each language; ``counts`` holds each word's occurrences there."""
    uses = np.zeros(probability.shape)
    for numbers, parts, lengths in _portions(words, probability.shape[1]):
        every = np.arange(len(parts))
        arcs = tree.arcs(parts)
        reached = _forward(arcs, len(parts), lengths.max(), probability)
        # Probability of all ways from a position to the end, weighted by occurrences.
        onward = np.zeros_like(reached)
        onward[lengths, every] = counts[numbers] / reached[lengths, every]
        for start, end, rows, pieces in reversed(arcs):
            through = probability[pieces] * onward[end, rows]
            onward[start, rows] += through
            through *= reached[start, rows]
            for language in range(uses.shape[1]):
                uses[:, language] += np.bincount(pieces, through[:, language], len(uses))
    return uses


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number

    def read(self, text: str | None) -> np.ndarray:
        """The numbers of a text's words."""
        words = (text or "").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _use_pieces(model: str, languages: list[str], probability):
    """Expected piece uses of a task's training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, place = Pieces(model), {name: i for i, name in enumerate(languages)}
        start = probability.value if probability else np.full((tree.count, len(languages)), 1 / tree.count)
        uses = np.zeros(start.shape)
        numbers, counts = _Numbers(), np.zeros((0, len(languages)))
        for batch in batches:
            read: list[list[np.ndarray]] = [[] for _ in languages]
            for text, language in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                read[place[language]].append(numbers.read(text.as_py()))
            counts = np.concatenate((counts, np.zeros((len(numbers) - len(counts), len(languages)))))
            for i, found in enumerate(read):
                if found:
                    counts[:, i] += np.bincount(np.concatenate(found), minlength=len(counts))
            if counts.size > REMEMBERED:
                uses += expected_pieces(tree, list(numbers), counts, start)
                numbers, counts = _Numbers(), counts[:0]
        uses += expected_pieces(tree, list(numbers), counts, start)
        piece, language = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(piece), pa.array(uses[piece, language])], names=["language", "piece", "uses"]
        )

    return run


def fit_languages(
    docs: DataFrame, model: str, text_col: str = "text", lang_col: str = "lang", rounds: int = ROUNDS
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learn from all documents with a language: languages, log priors and piece probabilities.

    The result grows with the number of languages, never with the documents.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("language")
    )
    shares = sorted(tuple(row) for row in known.groupBy("language").count().collect())
    languages = [name for name, _ in shares]
    size = Pieces(model).count
    probability, sent = np.full((size, len(languages)), 1 / size), None
    for _ in range(rounds if languages else 0):
        rows = (
            known.mapInArrow(_use_pieces(model, languages, sent), "language bigint, piece bigint, uses double")
            .groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toPandas()
        )
        uses = np.zeros(probability.shape)
        uses[rows["piece"], rows["language"]] = rows["uses"]
        probability = EVEN_SHARE / size + (1 - EVEN_SHARE) * uses / np.maximum(uses.sum(axis=0), 1e-300)
        sent = docs.sparkSession.sparkContext.broadcast(probability)
    counts = np.array([n for _, n in shares], float)
    return languages, np.log(counts / counts.sum()), probability


def _predict(model: str, fitted):
    """Per document its most probable language and that language's posterior probability."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, (languages, prior, probability) = Pieces(model), fitted.value
        numbers, scores = _Numbers(), np.zeros((0, len(languages)))
        for batch in batches:
            if scores.size > REMEMBERED:
                numbers, scores = _Numbers(), scores[:0]
            read = [numbers.read(text.as_py()) for text in batch.column(0)]
            fresh = list(numbers)[len(scores) :]
            scores = np.concatenate((scores, word_scores(tree, fresh, probability)))
            names, posterior = [], []
            for found in read:
                # Any letter lowers the probability in every language.
                if not scores[found].any():
                    names.append(UNDECIDED)
                    posterior.append(0.0)
                    continue
                total = prior + scores[found].sum(axis=0)
                names.append(languages[int(total.argmax())])
                posterior.append(float(1 / np.exp(total - total.max()).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(posterior, pa.float64())],
                names=[*batch.schema.names[1:], "lang_pred", "score"],
            )

    return run


def identify_languages(
    docs: DataFrame, model: str, train: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of every document after learning from those for which ``train`` holds.

    ``model`` is the path of a vocabulary file that every executor can read.
    Returns the id, ``held_out`` (``train`` does not hold), ``lang_pred`` and
    ``score``, the posterior probability of the prediction. Only the text is
    read for a prediction. Null texts, texts without a letter, and all texts if
    no training document has a language, get ``und`` and 0. Equally probable
    languages go to the first in order. Repeated rows each get a row.
    """
    rows = docs.select(
        F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("row_id"),
        (~F.coalesce(train, F.lit(False))).alias("held_out"), F.col(lang_col).alias("lang"),
    )
    fitted = docs.sparkSession.sparkContext.broadcast(fit_languages(rows.where("not held_out"), model))
    kind = docs.schema[id_col].dataType.simpleString()
    found = rows.drop("lang").mapInArrow(
        _predict(model, fitted), f"row_id {kind}, held_out boolean, lang_pred string, score double"
    )
    return found.withColumnRenamed("row_id", id_col)
