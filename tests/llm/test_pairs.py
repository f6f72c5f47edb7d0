"""Near-duplicate groups and fingerprints against brute force; all texts are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.llm.fingerprints import fingerprint, likeness
from pulsegrid.llm.ngram_join import ngram_groups

WORDS = [f"w{i}" for i in range(500)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_groups(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b)]
    label, before = {i: i for i, _ in sets}, None
    while label != before:
        before = dict(label)
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return {i: (len(s), label[i]) for i, s in sets}


def made_up_texts():
    draw = random.Random(5)
    rows = [(100, None), (101, ""), (102, " \n\t"), (103, "one"), (104, "ONE"), (105, "one two three")]
    base = draw.choices(WORDS, k=120)
    for i in range(60):
        edited = list(base)
        for _ in range(draw.randrange(6)):
            edited[draw.randrange(len(edited))] = draw.choice(WORDS)
        rows.append((i, " ".join(edited)))
    line = " ".join(WORDS[:9])
    rows += [(200 + i, f"{line}\n{' '.join(draw.choices(WORDS, k=draw.randrange(1, 12)))}") for i in range(30)]
    rows.append((300, " ".join(draw.choices(WORDS, k=30_000))))
    return rows


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, key string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(docs).collect()}
    assert found == brute_groups(rows)


def test_large_groups_with_many_sets_just_outside_equal_brute_force(spark):
    """Copies of one text with replaced, missing, added and shared edited words, up to and beyond the threshold."""
    draw = random.Random(11)
    base, rows = draw.choices(WORDS, k=150), []
    variant = base[:40] + draw.choices(WORDS, k=6) + base[46:]
    for i in range(400):
        edited = list(draw.choice([base, base, variant]))
        for _ in range(draw.randrange(9)):
            at = draw.randrange(len(edited))
            edited[at : at + draw.randrange(3)] = draw.choices(WORDS, k=draw.randrange(3))
        rows.append((i, " ".join(edited[: len(edited) - draw.choice([0, 0, 0, 12, 25, 40])])))
    found = ngram_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = brute_groups(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    sizes = Counter(label for _, label in expected.values())
    assert max(sizes.values()) > 100 and len(sizes) > 50


def test_groups_of_no_rows_repeated_rows_and_null_ids(spark):
    schema = "doc_id bigint, text string"
    assert ngram_groups(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(WORDS[:20])
    rows = ngram_groups(spark.createDataFrame([(7, text), (7, text), (3, text), (None, text)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (3, 3), (7, 3), (7, 3)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 60), (70, 71)], "a int, b int")
    labels = {r.node: r.label for r in connected_components(links).collect()}
    assert labels == {i: 0 for i in range(41)} | {70: 70, 71: 70}


def test_likeness_is_near_the_jaccard_similarity(spark):
    draw, rows = random.Random(2), [(None, "", 1.0), ("", "a b", 0.0)]
    for size in (1, 3, 9, 60, 800):
        for share in (0.0, 0.2, 1.0):
            a = draw.choices(WORDS, k=size)
            b = a[: size - int(size * share)] + draw.choices(WORDS, k=int(size * share))
            left, right = " ".join(a), " ".join(b)
            rows.append((left, right, len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))))
    df = spark.createDataFrame(rows, "a string, b string, true double")
    for r in df.withColumn("found", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect():
        assert abs(r.found - r.true) < 0.15
