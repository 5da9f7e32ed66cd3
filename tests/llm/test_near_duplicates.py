import random

import numpy as np

from salesmart.llm.components import connected_components
from salesmart.llm.minhash_dedup import candidate_pairs, compared, near_duplicates, signatures, without_near_duplicates

DRAW = random.Random(3)
WORDS = [f"word{i}" for i in range(3000)]


def text(n=200):
    return " ".join(DRAW.choices(WORDS, k=n))


def changed(t, edits):
    """Made-up near copy with single words replaced."""
    words = t.split()
    for k in DRAW.sample(range(len(words)), edits):
        words[k] = "other"
    return " ".join(words)


def likeness(a, b):
    runs = lambda t: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)}
    return len(runs(a) & runs(b)) / len(runs(a) | runs(b))


def test_groups_are_those_of_brute_force(documents):
    base = [text() for _ in range(12)]
    texts = base + [changed(t, e) for t in base for e in (1, 2, 6, 15)] + base[:3]
    got = {r.doc_id: r for r in near_duplicates(documents(enumerate(texts))).collect()}
    links = [(i, j) for i, a in enumerate(texts) for j in range(i) if a == texts[j] or likeness(a, texts[j]) >= 0.8]
    group = list(range(len(texts)))
    for _ in range(10):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert [got[i].group_id for i in range(len(texts))] == group
    assert [got[i].kept for i in range(len(texts))] == [g == i for i, g in enumerate(group)]


def test_crowded_bands_lose_no_link(documents):
    """Made-up texts that share a long passage, so that many agree in a band, and near copies among those with high ids."""
    passage = text(150)
    unlike = [f"{passage} {text(60)}" for _ in range(60)]
    copies = [changed(t, 3) for t in unlike[20:]]
    got = {r.doc_id: r.group_id for r in near_duplicates(documents(enumerate(unlike + copies))).collect()}
    assert all(likeness(a, b) >= 0.8 for a, b in zip(unlike[20:], copies))
    assert got == {**{i: i for i in range(60)}, **{60 + i: 20 + i for i in range(40)}}


def test_one_group_is_not_compared_with_every_leader(documents):
    """Nodes that are in one group already need no more pairs, however many agree in a band."""
    spark = documents([]).sparkSession
    nodes = spark.createDataFrame([(k, 0 if k < 40 else k, [7]) for k in range(42)], "node long, component long, bands array<long>")
    assert {tuple(r) for r in candidate_pairs(nodes, 8).collect()} == {(a, b) for a in range(8) for b in (40, 41)}


def test_odd_rows_and_one_row_for_each_group(documents):
    a = text()
    rows = [(5, a), (5, a), (7, changed(a, 1)), (None, text()), (1, None), (2, ""), (3, " "), (None, a)]
    kept = without_near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id for r in kept), key=str) == sorted([1, 3, None, None], key=str) or \
        sorted((r.doc_id for r in kept), key=str) == sorted([1, 3, 5, None], key=str)
    assert near_duplicates(documents(rows)).count() == len(rows)
    assert near_duplicates(documents([])).count() == 0


def test_signatures_agree_as_often_as_weighted_sets_are_alike():
    shared, own = np.arange(1, 601, dtype=np.uint64), np.arange(1000, 1200, dtype=np.uint64)
    spread = lambda x: x * np.uint64(0x9E3779B97F4A7C15)
    runs = spread(np.r_[shared, shared, own])
    s = signatures(runs, np.repeat([0, 1], [600, 800]), 2, 1024)
    assert abs((s[0] == s[1]).mean() - 0.75) < 0.06 and np.isfinite(s).all()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(200, 260)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 31)}, 100: 100, **{i: 100 for i in range(200, 260)}}


def test_runs_of_texts_too_unlike_in_length_are_not_compared(spark):
    runs = spark.createDataFrame([(n, bytearray(b"".join(i.to_bytes(8, "little") for i in range(size)))) for n, size in ((1, 10), (2, 8), (3, 7))], "node long, runs binary")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert {tuple(r) for r in compared(pairs, runs, 0.8).collect()} == {(1, 2, 0.8), (2, 3, 0.875)}
