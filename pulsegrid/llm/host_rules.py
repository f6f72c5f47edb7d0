"""Quality rules for documents, with verdicts on whole hosts.

A document fails its own rules when it is very short or repeats itself. The
failures of each host give a failure rate, shrunk towards the rates of all
hosts by a beta prior fitted to them, so that a host with few documents is not
judged by chance. Hosts whose rate is clearly too high lose all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.expressions import WORD, let, window_hashes, words
from pulsegrid.llm.storage import stored

SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\x0b\f\r"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(word_array: Column) -> Column:
    """Number of words inside windows that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            return F.filter(
                rows,
                lambda x, j: ((j > 0) & (F.get(rows, j - 1)["h"] == x["h"]))
                | F.coalesce(F.get(rows, j + 1)["h"] == x["h"], F.lit(False)),
            )

        starts = F.sort_array(F.transform(let(marked, repeated), lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    return let(let(word_array, lambda w: window_hashes(w, WINDOW)), count)


def measures(text: Column) -> Column:
    """The rule measures of a text as one struct of longs; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"),
        F.length(F.translate(text, _BLANKS, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(words(text)).cast("bigint").alias("n_repeat_words"),
    )


def fails_rules(measured: Column, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Whether a document fails by itself: too few words, or too many in repeated windows."""
    return (measured["n_words"] < min_words) | (
        100 * measured["n_repeat_words"] > max_repeat_percent * measured["n_words"]
    )


def host_verdicts(judged: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Shrunken failure rate of each host, and whether the host is rejected.

    ``judged`` has ``host`` and ``failed``. The beta prior matches the mean and
    the spread of the hosts' rates beyond what chance explains. A host is
    rejected when its posterior rate less two standard deviations is above
    ``max_rate``. Rows without a host get no verdict.
    """
    hosts = (
        judged.where(F.col("host").isNotNull()).groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("bigint")).alias("bad"))
    )
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("thin"))
    even = F.greatest(F.col("mean") * (1 - F.col("mean")), F.lit(1e-6))
    beyond = F.greatest(F.col("spread") - even * F.col("thin"), even / 1000)
    prior = prior.select("mean", F.greatest(even / beyond - 1, F.lit(2.0)).alias("strength"))
    weight = F.col("n") + F.col("strength")
    posterior = (F.col("bad") + F.col("mean") * F.col("strength")) / weight
    deviation = F.sqrt(F.col("host_rate") * (1 - F.col("host_rate")) / (weight + 1))
    return (
        hosts.join(F.broadcast(prior)).withColumn("host_rate", posterior)
        .select("host", "host_rate", (F.col("host_rate") - 2 * deviation > max_rate).alias("host_rejected"))
    )


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """One row per input row with its measures, its own verdict, its host's rate and ``kept``.

    A null or empty text has no words and fails. A null host has no verdict,
    so its documents are judged by themselves. An empty table gives an empty
    result; other columns are ignored.
    """
    judged = stored(
        docs.select(
            F.col(id_col).alias("row_id"), F.col(host_col).cast("string").alias("host"),
            measures(F.col(text_col)).alias("m"),
        ).withColumn("failed", fails_rules(F.col("m"))),
        "rule_measures",
    )
    return judged.join(host_verdicts(judged, max_rate), "host", "left").select(
        F.col("row_id").alias(id_col),
        *[F.col("m")[name].alias(name) for name in MEASURES],
        F.col("failed").alias("base_failed"),
        "host_rate",
        (~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
    )


def keep_good_documents(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass their own rules and whose host passes."""
    failed = fails_rules(measures(F.col(text_col)))
    judged = docs.select(F.col(host_col).cast("string").alias("host"), failed.alias("failed"))
    rejected = stored(host_verdicts(judged, max_rate).where("host_rejected").select("host"), "rejected_hosts")
    return docs.where(~failed).join(rejected, docs[host_col].cast("string") == rejected["host"], "left_anti")
