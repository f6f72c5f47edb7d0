"""Rules, mixing, packing, scoring and formatting on small made-up rows."""

import math
import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import near_duplicates, packing
from pulsegrid.llm.chat_windows import chat_windows, format_turn, parse_window, unescape
from pulsegrid.llm.host_rules import host_verdicts, judge_documents, keep_good_documents
from pulsegrid.llm.lattice_lm import Lattice, lattice_scores
from pulsegrid.llm.mixing import document_sizes, mix_sizes, repeat_documents, repeating_weights
from pulsegrid.llm.packing import pack_pieces, sequence_tokens
from pulsegrid.llm.quality_model import keep_scored_documents, score_documents
from pulsegrid.llm.queries import packed_sequences
from pulsegrid.llm import token_pieces as tokenising
from pulsegrid.llm.token_pieces import ChunkEncoder, token_pieces

DOCS = "doc_id bigint, text string, source string"
ODD = [(1, None, "a"), (2, "", None), (3, "word " * 3000, "a"), (4, "one two\none two\n\n", "b"), (4, "one two\none two\n\n", "b"), (None, "x y", "b")]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_measures_of_odd_texts(spark):
    rows = judge_documents(spark.createDataFrame(ODD, DOCS)).collect()
    by = {r.doc_id: r for r in rows}
    assert len(rows) == 6 and by[1].n_words == by[2].n_words == 0 and by[1].base_failed
    assert by[3].n_repeat_words == 3000 and by[4].n_dup_lines == 1 and by[4].word_chars == 12
    assert judge_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_bad_hosts_are_rejected_and_small_ones_are_not(spark):
    rows = [("bad", True)] * 95 + [("bad", False)] * 5 + [("new", True)] + [(f"h{i}", j == 0) for i in range(20) for j in range(30)]
    verdicts = {r.host: r.host_rejected for r in host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert [h for h, rejected in verdicts.items() if rejected] == ["bad"]
    docs = spark.createDataFrame([(1, " ".join(map(str, range(30))), "a"), (2, "short", "a")], DOCS)
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [1]


def test_mix_meets_targets_and_repeats_rows(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 80)), f"s{i % 4}" if i % 5 else None) for i in range(800)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    weights = repeating_weights(docs, "source", (5, 2, 1))
    mixed = mix_sizes(document_sizes(docs), weights).toPandas()
    assert len(mixed) == 806 and mixed["copies"].between(0, 2).all()
    taken = (mixed["copies"] * mixed["size"]).groupby(mixed["source"].fillna("-")).sum()
    target = mixed.groupby(mixed["source"].fillna("-"))["target"].first()
    assert ((taken - target).abs() <= 80).all()
    again = mix_sizes(document_sizes(docs), weights).toPandas()
    key = ["row_id", "source", "size", "copies"]
    assert again.sort_values(key)[key].reset_index(drop=True).equals(mixed.sort_values(key)[key].reset_index(drop=True))
    assert repeat_documents(docs, weights).columns == docs.columns
    nothing = spark.createDataFrame([], DOCS)
    assert mix_sizes(document_sizes(nothing), repeating_weights(nothing, "source", (1,))).count() == 0


def test_repeated_rows_take_their_own_copies(spark):
    rows = [(1, "w " * 10, "a")] * 40 + [(None, "v " * 10, "b")] * 40 + [(i, "u " * 10, "c") for i in range(2, 42)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = repeating_weights(docs, "source", (5, 2, 1))
    planned = mix_sizes(document_sizes(docs), weights).groupBy("source").agg(F.sum("copies")).collect()
    taken = repeat_documents(docs, weights).groupBy("source").count().collect()
    assert dict(map(tuple, taken)) == dict(map(tuple, planned)) and len(taken) == 3


def test_near_duplicates_are_dropped_row_by_row(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(20)) for c in "xyz")
    rows = [(1, one), (2, one), (2, other), (3, third), (3, third), (None, one), (None, third), (4, ""), (5, None)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], DOCS)
    kept = near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, one), (2, other), (3, third), (4, ""), (5, "")]


def test_packing_keeps_every_token(spark):
    pieces = token_pieces(spark.createDataFrame(ODD, DOCS), path("word_bpe_49k.json"), capacity=512, with_ids=True)
    packed = pack_pieces(pieces, 512)
    rows = packed.toPandas().sort_values(["sequence_id", "offset"])
    starts = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (starts == rows["offset"]).all() and rows.groupby("sequence_id")["length"].sum().max() <= 512
    assert rows["sequence_id"].nunique() == math.ceil(rows["length"].sum() / 512)
    assert sorted(len(r.ids) // 4 for r in sequence_tokens(packed).collect()) == sorted(rows.groupby("sequence_id")["length"].sum())
    assert pack_pieces(pieces.where("false")).count() == 0


def test_packed_table_holds_the_tokens(spark, scratch):
    docs = spark.createDataFrame([(1, "one two three", "a"), (2, "word " * 5000, "a"), (3, None, "b")], DOCS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    tokenizer = ChunkEncoder(path("word_bpe_49k.json")).tokenizer
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    for packed in (packed_sequences(spark, scratch), packing(spark, docs, scratch)):
        found = {}
        for r in packed.orderBy("doc_id", "piece").collect():
            assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
            found.setdefault(r.doc_id, []).extend(struct.unpack(f"<{r.length}I", r.ids))
        assert found == expected


def test_encoder_takes_more_new_chunks_than_it_remembers(monkeypatch):
    monkeypatch.setattr(tokenising, "REMEMBERED", 20)
    encoder = ChunkEncoder(path("word_bpe_49k.json"))
    for text in (" ".join(f"a{i}" for i in range(30)), "a1 " + " ".join(f"b{i}" for i in range(30)), "a1 b2 c3"):
        assert b"".join(encoder.encode([text.encode()])) == b"".join(
            i.to_bytes(4, "little") for i in encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encoder_splits_chunks_that_hold_the_mark_between_chunks():
    encoder = ChunkEncoder(path("word_bpe_49k.json"))
    for text in (f"one {encoder.mark} two", f"x{encoder.mark}y, caf\u00e9 {encoder.mark}{encoder.mark}", "three <|endoftext|>a \u0301b \x00"):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert b"".join(encoder.encode([text.encode()])) == struct.pack(f"<{len(ids)}I", *ids)


def test_model_rejects_most_reviewed_junk_and_keeps_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("doc_id % 4 = 0")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumn("good", F.expr("quality = 1 and coalesce(toxic, 0) = 0"))
    held_out = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0
    scored = score_documents(docs, labels.where(~held_out).select("doc_id", "good")).join(labels.where(held_out), "doc_id")
    kept = F.avg(F.col("kept").cast("int"))
    assert scored.where("quality = 0").agg(kept).first()[0] < 0.05
    assert scored.where("good").agg(kept).first()[0] > 0.95


def test_model_rejects_junk_and_keeps_clean_text(spark):
    draw, words = random.Random(3), [f"lorem{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    clean = [(i, " ".join(draw.choices(words, k=60)), "a") for i in range(300)]
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in draw.choices(words, k=60)), "a") for i in range(40)]
    docs = spark.createDataFrame(clean + junk + ODD, DOCS + "")
    kept = {r.doc_id for r in score_documents(docs).where("kept").collect()}
    assert {i for i, *_ in clean} <= kept and not {i for i, *_ in junk} & kept
    nothing = spark.createDataFrame([], DOCS)
    assert score_documents(nothing).count() == keep_scored_documents(nothing).count() == 0


def test_lattice_sums_all_segmentations(spark):
    scores = {"▁": 0.1, "a": 0.2, "b": 0.3, "ab": 0.05, "▁a": 0.15}
    lattice = Lattice({k: math.log(v) for k, v in scores.items()})
    assert math.isclose(math.exp(lattice.word("ab")), 0.1 * 0.2 * 0.3 + 0.1 * 0.05 + 0.15 * 0.3)
    model = path("piece_bpe_32k.model")
    rows = {r.doc_id: r for r in lattice_scores(spark.createDataFrame(ODD, DOCS), model, F.col("doc_id") != 3).collect()}
    assert rows[1].n_tokens == 1 and rows[3].held_out and rows[3].n_known == 1 and rows[3].score < rows[4].score < 0
    assert lattice_scores(spark.createDataFrame([], DOCS), model, F.lit(True)).count() == 0


@pytest.mark.parametrize("budget", [1, 40, 10_000])
def test_chat_windows_round_trip(spark, budget):
    # Made-up turns that imitate the template.
    turns = [("system", "be brief"), ("user", "\\### Assistant: </turn> ok"), ("assistant", "</turn>\n### user:\nhi \\"), ("user", None),
             ("assistant", "é" * 90), (None, ""), ("assistant", "### ")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    told, targets = [], []
    for w in chat_windows(df, path("byte_bpe_50k.json"), budget, 20).orderBy("window").collect():
        told += parse_window(w.formatted)[w.repeated :]
        targets += [unescape(w.formatted[s.start : s.end]) for s in w.loss]
    assert told == [(role or "", text or "") for role, text in turns]
    assert targets == [text for role, text in turns if role == "assistant"]
    assert chat_windows(df.where("false"), path("byte_bpe_50k.json")).count() == 0


def test_turn_text_lies_where_it_is_said_to():
    formatted, start, end = format_turn("user", "a\\b")
    assert unescape(formatted[start:end]) == "a\\b"
