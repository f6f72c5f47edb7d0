"""Spelling variants, collocations and languages against brute force on invented texts."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from pulsegrid.llm import spelling
from pulsegrid.llm.collocations import collocations
from pulsegrid.llm.language_id import identify_languages
from pulsegrid.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, lang string, word string, n string, a string"


def documents(spark, rows):
    """Rows of id, text and language, with extra columns named like the operators' own."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_variants(texts, least_letters, least_count, lead):
    lower = {i: i + 32 for i in range(65, 91)}
    found = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if len(w) >= least_letters and c >= least_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= lead * n[w]:
            form[w] = best
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


@pytest.mark.parametrize("block", [spelling.BLOCK, 5])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(3)
    stems = ["".join(p) for p in product("ab", repeat=4)] + ["Éaab", "éaab", "aaaab", "aaaaab", "bbbbé"]
    texts = [" ".join(rng.choice(stems) for _ in range(rng.choice((0, 5, 60)))) for _ in range(30)]
    texts += ["aaaa " * 400, "aaab-" * 60, None, "", "abÀb×abab9AbAb", "x" * 3000 + " " + "x" * 3001]
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)] * 2)
    got = spelling_variants(docs, least_letters=3, least_count=2, lead=3)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected_variants(texts * 2, 3, 2, 3)
    assert len(rows) == len(set(rows))


def expected_collocations(rows, least, longest, top):
    counts, n = defaultdict(Counter), Counter()
    lower = {i: i + 32 for i in range(65, 91)}
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "B", "c", "Dé", "dé", "　", "x-y"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice((0, 1, 9, 200)))), rng.choice(("p", "q", None))) for i in range(40)]
    rows += [(50, "one two\tthree  four five six. " * 30, "q"), (51, None, "q"), (52, "", None), (53, "a.a,a;a:a!a?a\na\ra\x0ba\x0ca", "p")]
    rows += [rows[0]] * 3 + [(60, "solo", "und"), (61, "a b " * 5000, "p")]
    got = collocations(documents(spark, rows), least=12, top=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected_collocations(rows, 12, 5, 25)


def test_languages_of_held_out_texts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(7)
    # Invented languages: each has its own syllables.
    syllables = {"one": ["tha", "en", "ing", "wo"], "two": ["que", "ado", "ñi", "en"], "three": ["ß", "sch", "üb", "wo"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12)), lang)
        for i in range(90) for lang in [sorted(syllables)[i % 3]]
    ]
    odd = [(900, None, "one"), (901, "12 + 3 _", "two"), (902, "", None), (903, "ENINGTHA " * 3000, None), (904, "ß" * 5000, None), (None, "Ж漢𝒳", "two")]
    docs = documents(spark, rows + odd + odd[-1:])
    got = identify_languages(docs, model, F.col("doc_id") % 5 != 0)
    assert got.columns == ["doc_id", "held_out", "lang_pred", "score"]
    found = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows) + len(odd) + 1
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0)
    assert [found[i].lang_pred for i in (900, 901, 902, 903, 904)] == ["und", "und", "und", "one", "three"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[0].held_out and not found[1].held_out and found[None].held_out


def test_forward_recursion_sums_all_segmentations():
    import numpy as np

    from pulsegrid.llm import language_id

    tree = language_id.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    probability = np.random.default_rng(1).random((tree.count, 2)) / tree.count
    pieces = {}
    for start, end, _, piece in tree.arcs(["▁there"]):
        pieces[start, end] = probability[piece[0]]

    def ways(at):
        return np.ones(2) if at == 6 else sum(p * ways(end) for (start, end), p in pieces.items() if start == at)

    assert np.allclose(np.exp(language_id.word_scores(tree, ["There,".lower()], probability)[0]), ways(0))
    uses = language_id.expected_pieces(tree, ["there"], np.array([[3.0, 0.0]]), probability)
    lengths = {piece[0]: end - start for start, end, _, piece in tree.arcs(["▁there"])}
    # However it is cut, every occurrence uses six signs.
    by_length = defaultdict(float)
    for piece, length in lengths.items():
        by_length[length] += uses[piece, 0] * length
    assert sum(by_length.values()) == pytest.approx(18) and not uses[:, 1].any()


def test_empty_tables(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, [(1, "a b", "x")]).where("false")
    assert spelling_variants(docs).count() == collocations(docs).count() == 0
    assert identify_languages(docs, model, F.lit(True)).count() == 0
    unlabelled = documents(spark, [(1, "words here", None)])
    assert [tuple(r) for r in identify_languages(unlabelled, model, F.lit(True)).collect()] == [(1, False, "und", 0.0)]
