"""Quality classifier trained without hand labels.

Simple heuristics vote on every document. Each sees one trait (shouting,
stray symbols, repetition, insults, ...), may abstain, and is sometimes wrong.
Expectation-maximisation over the counts of all vote patterns estimates how
reliable each heuristic is, and gives every document a probability of being
good. Those probabilities train a linear scorer on hashed words, word stems and
word shapes, which also judges faults that no heuristic looks for, as far as
reviewed documents show them.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.expressions import GAP, WORD, let, words
from pulsegrid.llm.storage import stored

# Words that mark abusive text.
INSULTS = (
    "clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
)
BAD, GOOD, ABSTAIN = 1, 0, 2
FEATURES = 1 << 17
# Least score of a document that stays. On reviewed documents that were held out, lower values keep
# more junk, such as repeated words; higher ones reject more short clean texts than junk.
THRESHOLD = 0.7
# Largest number of documents that the linear scorer is fitted on.
TRAINING_ROWS = 20_000
EM_STEPS = 200
# Letters in a word stem.
STEM = 4
# Weight of a reviewed document against one that only the heuristics judged, and trust in a review.
REVIEW_WEIGHT, REVIEW_TRUST = 5.0, 0.98


def _vote(value: Column, bad: Column, good: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes(text: Column, insults: tuple[str, ...] = INSULTS) -> dict[str, dict[str, Column]]:
    """The heuristics' votes on a text, grouped by the fault they look for."""
    text = F.coalesce(text, F.lit(""))
    count = F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1))
    size = F.greatest(F.length(text), F.lit(1))
    loud = F.regexp_count(text, F.lit(r"\p{Lu}")) / size
    loud_words = F.regexp_count(text, F.lit(r"\p{Lu}{2,}(?!\p{Ll})")) / count
    emphatic = F.regexp_count(text, F.lit(r"[!?]{2}")) / count
    symbols = (size - F.length(F.translate(text, "#*$%&|<>{}[]\\^~_=", ""))) / size
    runs = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]^~_=]+")) / count
    distinct = let(words(F.lower(text)), lambda w: F.size(F.array_distinct(w))) / F.sqrt(count)
    lines = let(F.split(text, "\n"), lambda x: F.size(F.array_distinct(x)) / F.size(x))
    insulting = F.regexp_count(F.lower(text), F.lit(r"\b(?:" + "|".join(insults) + r")\b"))
    return {
        "shouting": {
            "capitals": _vote(loud, loud > 0.3, loud < 0.15),
            "loud_words": _vote(loud_words, loud_words > 0.3, loud_words < 0.1),
            "emphasis": _vote(emphatic, emphatic > 0.1, emphatic < 0.02),
        },
        "symbols": {
            "share": _vote(symbols, symbols > 0.03, symbols < 0.01),
            "runs": _vote(runs, runs > 0.1, runs < 0.03),
        },
        "monotony": {
            "vocabulary": _vote(distinct, distinct < 1.5, distinct > 3),
            "lines": _vote(lines, lines < 0.4, lines > 0.7),
            "length": _vote(count, count < 10, count >= 40),
        },
        "abuse": {
            "insult": _vote(insulting, insulting > 0, insulting == 0),
            "insults": _vote(insulting, insulting > 1, insulting == 0),
            "density": _vote(insulting, 500 * insulting > count, insulting == 0),
        },
    }


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the share of bad documents and each heuristic's vote rates per class.

    ``patterns`` holds one row of votes per distinct pattern and ``counts`` its
    number of documents. Votes are taken as independent within a class. Returns
    the share and an array [heuristic, class, vote], class 1 being bad.
    """
    heuristics = patterns.shape[1]
    rates = np.tile(np.array([[0.1, 0.6, 0.3], [0.3, 0.4, 0.3]]), (heuristics, 1, 1))
    rates[:, 0] = [0.7, 0.05, 0.25]
    rates[:, 1] = [0.3, 0.45, 0.25]
    share = 0.1
    for _ in range(EM_STEPS):
        bad = bad_probability(patterns, share, rates)
        share_now = float((counts * bad).sum() + 1) / (counts.sum() + 10)
        for h, vote in product(range(heuristics), (GOOD, BAD, ABSTAIN)):
            cast = counts * (patterns[:, h] == vote)
            rates[h, 0, vote] = (cast * (1 - bad)).sum() + 0.1
            rates[h, 1, vote] = (cast * bad).sum() + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        if abs(share_now - share) < 1e-9:
            break
        share = share_now
    return share, rates


def bad_probability(patterns: np.ndarray, share: float, rates: np.ndarray) -> np.ndarray:
    """Posterior probability that documents with these votes are bad."""
    seen = np.arange(patterns.shape[1])
    good = np.log1p(-share) + np.log(rates[seen, 0, patterns]).sum(axis=1)
    bad = np.log(share) + np.log(rates[seen, 1, patterns]).sum(axis=1)
    return 1 / (1 + np.exp(np.clip(good - bad, -500, 500)))


def _features(text: Column) -> Column:
    """Distinct lower-case words, their first letters, and word shapes written in capitals."""
    text = F.coalesce(text, F.lit(""))
    shape = text
    for pattern, letter in ((r"\p{Lu}+", "U"), (r"[\p{L}&&[^\p{Lu}]]+", "L"), (r"\p{N}+", "N")):
        shape = F.regexp_replace(shape, pattern, letter)
    found = F.array_distinct(F.split(F.lower(text), GAP))
    stems = let(found, lambda w: F.concat(w, F.transform(w, lambda x: F.concat(F.substring(x, 1, STEM), F.lit("-")))))
    return F.array_distinct(F.concat(stems, F.split(shape, GAP)))


class QualityModel:
    """A fitted scorer. ``score`` is the probability that a text is good."""

    def __init__(self, hasher: HashingTF, scorer):
        self.hasher, self.scorer = hasher, scorer

    def score(self, docs: DataFrame, text_col: str = "text", out: str = "score") -> DataFrame:
        """Add the score to every row; other columns stay as they are."""
        held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), _features(docs[text_col]).alias("_words"))
        scored = self.scorer.transform(self.hasher.transform(held))
        return scored.select("_row.*", F.get(vector_to_array("_good"), F.lit(1)).alias(out))


def fit_quality_model(
    docs: DataFrame, reviews: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> QualityModel | None:
    """Estimate the heuristics' reliability on all of ``docs`` and fit the scorer.

    ``reviews`` (``id_col``, ``good`` boolean) may name documents that people
    judged; their verdict outweighs the heuristics. The scorer is fitted on a
    sample of about ``training_rows`` documents, taken by a hash of id and text
    length. Returns None for an empty table.
    """
    faults = votes(F.col(text_col))
    columns = [v.alias(f"{fault}_{name}") for fault, group in faults.items() for name, v in group.items()]
    names = [f"{fault}_{name}" for fault, group in faults.items() for name in group]
    # Three votes per heuristic bound the number of patterns, whatever the number of documents.
    patterns = docs.select(*columns).groupBy(*names).count().toPandas()
    total = int(patterns["count"].sum())
    if not total:
        return None
    good = np.ones(len(patterns))
    for fault, group in faults.items():
        seen = patterns[[f"{fault}_{name}" for name in group]].to_numpy()
        share, rates = estimate_reliability(seen, patterns["count"].to_numpy(float))
        good *= 1 - bad_probability(seen, share, rates)
    posterior = docs.sparkSession.createDataFrame(patterns[names].assign(_p=good))

    nth = max(1, total // training_rows)
    chosen = docs.where(F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(nth)) == 0)
    hasher = HashingTF(numFeatures=FEATURES, inputCol="_words", outputCol="_hashed", binary=True)
    judged = chosen.select(F.col(id_col).alias("_id"), *columns, _features(F.col(text_col)).alias("_words")).join(
        F.broadcast(posterior), names
    )
    if reviews is None:
        judged = judged.withColumn("_good", F.lit(None).cast("boolean"))
    else:
        verdicts = reviews.groupBy(F.col(id_col).alias("_id")).agg(F.min("good").alias("_good"))
        judged = judged.join(verdicts, "_id", "left")
    trusted = F.when(F.col("_good"), REVIEW_TRUST).when(~F.col("_good"), 1 - REVIEW_TRUST).otherwise(F.col("_p"))
    weight = F.when(F.col("_good").isNull(), 1.0).otherwise(REVIEW_WEIGHT)
    labelled = (
        hasher.transform(judged.select("_words", trusted.alias("p"), weight.alias("w")))
        .select("_hashed", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), (F.col("p") * F.col("w")).alias("weight")),
            F.struct(F.lit(0.0).alias("label"), ((1 - F.col("p")) * F.col("w")).alias("weight")),
        )).alias("case"))
        .select("_hashed", "case.*").where("weight > 0.001")
    )
    learner = LogisticRegression(
        featuresCol="_hashed", labelCol="label", weightCol="weight", probabilityCol="_good", rawPredictionCol="_raw",
        predictionCol="_class", maxIter=25, regParam=0.0003, standardization=False,
    )
    # Fitting reads its rows several times.
    return QualityModel(hasher, learner.fit(stored(labelled, "training_rows")))


def score_documents(
    docs: DataFrame, reviews: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Fit on ``docs`` and return each row's id, ``score`` and ``kept`` (score at least ``threshold``).

    Null texts count as empty and share one score. Repeated rows each get a row.
    An empty table gives an empty result.
    """
    model = fit_quality_model(docs, reviews, id_col, text_col)
    narrow = docs.select(id_col, text_col)
    scored = model.score(narrow, text_col) if model else narrow.withColumn("score", F.lit(0.0))
    return scored.select(id_col, "score", (F.col("score") >= threshold).alias("kept"))


def keep_scored_documents(
    docs: DataFrame, reviews: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score reaches ``threshold``."""
    model = fit_quality_model(docs, reviews, id_col, text_col)
    if model is None:
        return docs
    return model.score(docs, text_col, "_score").where(F.col("_score") >= threshold).select(*docs.columns)
