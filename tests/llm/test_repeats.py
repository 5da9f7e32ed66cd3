import random

import numpy as np

from salesmart.llm.passage_dedup import compact_windows, without_repeated_passages
from salesmart.llm.suffix_dedup import stretches, suffix_array, without_repeated_strings

DRAW = random.Random(8)


def prose(n):
    return " ".join("".join(DRAW.choices("abcdefgé", k=DRAW.randint(2, 9))) for _ in range(n))


def brute_force(rows, width):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - width + 1):
            if data[k:k + width] in seen:
                gone[k:k + width] = b"\1" * width
            seen.add(data[k:k + width])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
    return out


def test_repeated_strings_match_brute_force(documents):
    shared, other = prose(40), prose(60)
    rows = [(3, prose(50) + shared + prose(20)), (1, shared), (9, "x" + shared[3:] + other), (4, other + " ab" * 90 + other[:250]),
            (5, None), (6, ""), (7, other), (8, "a" * 400), (10, shared + prose(3)), (11, prose(300))]
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in without_repeated_strings(documents(rows), 100).collect()}
    assert got == brute_force(rows, 100)


def test_repeated_rows_and_missing_ids(documents):
    text = prose(50)
    got = without_repeated_strings(documents([(1, text), (1, text), (None, text)]), 100).collect()
    assert [r.n_removed for r in got] == [0, 0, 0]
    assert without_repeated_strings(documents([]), 100).count() == 0


def test_two_stage_suffix_arrays():
    rng = np.random.default_rng(1)
    for _ in range(200):
        text = rng.integers(97, 97 + int(rng.integers(1, 4)), int(rng.integers(1, 60))).astype(np.uint8)
        assert suffix_array(text, 64).tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:])


def test_compact_windows_are_all_long_spans_of_a_smallest_value():
    rng = np.random.default_rng(2)
    for _ in range(100):
        ends = np.cumsum(rng.integers(0, 30, 4))
        starts = np.r_[0, ends[:-1]]
        values = rng.integers(0, 30, ends[-1]).astype(np.uint64) << np.uint64(8)
        width, want = int(rng.integers(1, 7)), set()
        for k in range(4):
            for at in range(starts[k], ends[k]):
                left = right = at
                while left > starts[k] and values[left - 1] > values[at]:
                    left -= 1
                while right + 1 < ends[k] and values[right + 1] >= values[at]:
                    right += 1
                if right - left + 1 >= width:
                    want.add((left, at, right, k))
        assert {tuple(w) for w in compact_windows(values, starts, ends, width).tolist()} == want


def test_repeated_passages_go_and_all_else_stays(documents):
    passage = prose(70)
    edited = passage.split()
    edited[30] = "changed"
    before, after, clean = prose(40), prose(45), prose(200)
    rows = [(1, f"{prose(30)} {passage} {prose(30)}"), (2, f"{before} {passage} {after}"), (3, f"{before[:50]} {' '.join(edited)}"),
            (4, clean), (5, None), (6, ""), (None, passage), (7, prose(5) + " " + " ".join(passage.split()[:30]))]
    got = {r.doc_id: r for r in without_repeated_passages(documents(rows), 50).collect()}
    assert got[2].text.split() == f"{before} {after}".split() and [p.source for p in got[2].passages] == [1]
    assert got[3].text.split() == before[:50].split()
    texts = dict(rows)
    assert all(got[i].text == texts[i] and not got[i].passages for i in (1, 4, 5, 6, None, 7))
    assert got[2].score == -1.0 and got[2].lang == "en"
    assert without_repeated_passages(documents([]), 50).count() == 0


def test_passages_with_words_put_in_or_left_out(documents):
    passage, long = prose(80).split(), prose(270).split()
    more = passage[:40] + ["more"] + passage[40:]
    less = passage[:40] + passage[41:]
    often = [w for k in range(0, 270, 45) for w in [*long[k:k + 45], "more"]][:-1]
    before, after = prose(20), prose(20)
    rows = [(1, f"{prose(30)} {' '.join(passage)} {prose(30)}"), (2, " ".join(long))]
    rows += [(k, f"{before} {' '.join(words)} {after}") for k, words in ((3, more), (4, less), (5, often))]
    got = {r.doc_id: r for r in without_repeated_passages(documents(rows), 50).collect()}
    assert [{(p.first_word, p.end) for p in got[k].passages if p.source < 3} for k in (3, 4, 5)] == [{(20, 101)}, {(20, 99)}, {(20, 295)}]


def test_columns_named_like_inner_ones_stay(documents):
    passage = prose(70)
    docs = documents([(1, passage), (2, f"{passage} {prose(9)}")]).selectExpr("*", "'a' AS tests", "7 AS tested_id", "1 AS source_", "2 AS passages")
    got = {r.doc_id: r for r in without_repeated_passages(docs, 50).collect()}
    assert (got[2].tests, got[2].tested_id, got[2].source_) == ("a", 7, 1) and len(got[2].text.split()) == 9 and [p.source for p in got[2].passages] == [1]


def test_shorter_passage_before_a_longer_one(documents):
    short, long = prose(60), prose(100)
    rows = [(1, f"{short} {prose(20)} {long}"), (2, f"{short} {prose(20)} {long}")]
    got = {r.doc_id: r for r in without_repeated_passages(documents(rows), 50).collect()}
    assert [(p.first_word, p.end) for p in got[2].passages] == [(0, 60), (80, 180)]


def test_passage_whose_parts_all_stand_in_earlier_documents(documents):
    passage = prose(60).split()
    parts = [" ".join(passage[k:k + 35]) for k in (0, 12, 25)]
    rows = [(1, f" {prose(20)} ".join(parts)), (2, f"{parts[1]} {prose(30)}"), (50, f"{prose(20)} {' '.join(passage)}"), (90, f"{' '.join(passage)} {prose(20)}")]
    got = {r.doc_id: r for r in without_repeated_passages(documents(rows), 50).collect()}
    assert [(p.first_word, p.end, p.source) for p in got[90].passages] == [(0, 60, 50)] and not got[50].passages


def test_every_passage_with_one_edit_is_found(documents):
    rows = []
    for k in range(400):
        passage = prose(50).split()
        edited = passage[:]
        edited[DRAW.randrange(5, 45)] = "changed"
        rows += [(k, f"{prose(10)} {' '.join(passage)} {prose(10)}"), (1000 + k, f"{prose(10)} {' '.join(edited)} {prose(10)}")]
    got = {r.doc_id: [(p.first_word, p.end, p.source) for p in r.passages] for r in without_repeated_passages(documents(rows), 50).collect()}
    assert [k for k in range(400) if got[k] or not any(a <= 10 and b >= 60 and source == k for a, b, source in got[1000 + k])] == []


def test_edited_passage_whose_sides_stand_in_different_earlier_documents(documents):
    rows = []
    for k in range(0, 400, 4):
        passage = prose(60).split()
        edited = [*passage[:30], "changed", *passage[31:]]
        rows += [(k, f"{prose(20)} {' '.join(passage[:30])} {prose(20)}"), (k + 1, f"{prose(20)} {' '.join(passage[30:])} {prose(20)}"),
                 (k + 2, f"{prose(20)} {' '.join(passage)} {prose(20)}"), (k + 3, f"{prose(20)} {' '.join(edited)} {prose(20)}")]
    got = {r.doc_id: [(p.first_word, p.end, p.source) for p in r.passages] for r in without_repeated_passages(documents(rows), 50).collect()}
    assert [k for k in range(0, 400, 4) if got[k] or got[k + 1] or got[k + 2] or got[k + 3] != [(20, 80, k + 2)]] == []


def test_checksums_of_stretches_use_all_bits():
    text = np.frombuffer(prose(2000).encode(), np.uint8)
    assert np.bitwise_or.reduce(stretches(text, np.array([0, len(text)]), 100)[1]) == 2**64 - 1
